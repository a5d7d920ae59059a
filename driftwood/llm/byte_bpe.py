"""Byte-level BPE: whole texts to token ids and back, exactly as the vocabulary's own library does it.

Texts are cut into pieces with array operations (see ``pretokenize``). Each distinct piece is merged
once per worker and cached; a text's ids are its pieces' ids put together. Decoding copies each
token's bytes to the offset that the lengths of the tokens before it give.

Ids travel as one binary value per document, little-endian unsigned 32-bit integers: compact, and
readable by any array library. Nothing is shuffled, so a lost executor costs its own partitions only.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.pretokenize import split_texts

# Texts are worked on in groups of about this many characters, which bounds the arrays in memory.
GROUP_CHARS = 1_000_000
# Distinct pieces kept per worker; when full, the cache starts anew.
CACHED_PIECES = 400_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as file:
        return file.read()


class PieceIds(dict):
    """Piece of UTF-8 text -> its ids as packed 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(merge(piece, self.ranks), "<u4").tobytes()
        return ids


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the adjacent pair of lowest rank, leftmost first, until no pair is a token."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    find, pop, push = ranks.get, heapq.heappop, heapq.heappush
    end = [*range(1, size + 1), 0]  # of the part that starts here; 0 once it was joined to the one before
    start = [0, *range(size)]  # of the part that ends here
    heap = [(rank, i, i + 1, i + 2) for i in range(size - 1) if (rank := find(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, right, stop = pop(heap)
        if end[left] != right or end[right] != stop:
            continue
        end[left], end[right], start[stop] = stop, 0, left
        if (after := end[stop]) and (rank := find(piece[left:after])) is not None:
            push(heap, (rank, left, stop, after))
        if left and (rank := find(piece[(before := start[left]) : stop])) is not None:
            push(heap, (rank, before, left, stop))
    return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.ids = PieceIds(ranks)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces, ends = split_texts(texts)
        ids = list(map(self.ids.__getitem__, pieces))
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        source = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.all_bytes[source].tobytes()


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """One codec per vocabulary and worker, so that its cache serves every task of the worker."""
    return Codec(rank_file)


def groups_of_texts(texts: Iterable[str | None], limit: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts, NULL as empty, in groups of about ``limit`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``token_ids``, packed little-endian 32-bit integers.

    A NULL or empty text has no tokens (an empty value). Repeated rows and NULL ids are kept as they
    are; other columns are not read. ``rank_path`` is read here and its content sent to the workers.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file.value)
        for batch in batches:
            done = [x for group in groups_of_texts(t.as_py() for t in batch["text"]) for x in own.encode(group)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(done, pa.binary())], ["id", "token_ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``token_ids`` back to bytes: the input's rows with a column ``decoded`` in place of any such column.

    The bytes are the UTF-8 text that was encoded; NULL ids give NULL.
    """
    rank_file = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file.value)
        for batch in batches:
            done = [None if (ids := x.as_py()) is None else own.decode(ids) for x in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(done, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def encoding_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the text decoded from them."""
    coded = decode_documents(encode_documents(docs, rank_path), rank_path)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
