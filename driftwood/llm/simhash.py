"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the document's
word shingles. Documents whose fingerprints differ in few bits are linked, and links join documents to
groups.

Fingerprints are compared in small blocks that miss no close pair (see ``fingerprint_blocks``). Within a
block they are stored as bit planes, one long integer per bit position. Shifting a plane against itself compares every fingerprint with one further
on; bitwise counters with carries add up the differences of all these pairs at once, and a comparison
ends as soon as every pair has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components, local_roots
from driftwood.llm.fingerprint_blocks import BITS, close_blocks
from driftwood.session import scratch_root

HASH_SEED = 42
# Fingerprints compared with each other in one block. Larger blocks are cut into tiles of this size, and
# every pair of tiles is compared by itself.
TILE = 1024
# Fingerprints whose bit planes are laid side by side.
LANES = 16_384

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the shingles of a UTF-8 text; words are split at ASCII white space, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, BITS // 8)
    set_bits = [np.bincount(octets[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(BITS // 8)]
    majority = np.concatenate(set_bits) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little", signed=True)


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``hash`` (of the text) and ``fingerprint`` (a signed 64-bit integer) of every row; NULL texts count as empty."""
    docs = docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("hash"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or b"", shingle_words) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["hash"], pa.array(found, pa.int64())], ["id", "hash", "fingerprint"])

    return docs.mapInArrow(run, "id bigint, hash bigint, fingerprint bigint")


def close_pairs(values: np.ndarray, following: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of values that differ in at most ``radius`` bits, j among the ``following[i]`` next ones."""
    planes = [_as_integer((values >> np.uint64(bit)) & np.uint64(1)) for bit in range(BITS)]
    width = radius.bit_length()
    start = (1 << width) - radius - 1  # so that one difference too many runs over the counters
    found = []
    for shift in range(1, int(following.max(initial=0)) + 1):
        near = _as_integer(following >= shift)
        counters = [near if start >> i & 1 else 0 for i in range(width)]
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & near
            for i in range(width):
                if not carry:
                    break
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            near ^= carry
            if not near:
                break
        else:
            lanes = np.frombuffer(near.to_bytes(len(values) // 8 + 1, "little"), np.uint8)
            left = np.flatnonzero(np.unpackbits(lanes, bitorder="little"))
            found.append((left, left + shift))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def _as_integer(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags.astype(bool), bitorder="little").tobytes(), "little")


def links_within(values: DataFrame, radius: int, parts: int) -> DataFrame:
    """``node`` and ``near``: links that connect all ``id`` whose ``fingerprint`` are within the radius.

    Not every close pair is a row, but all that are close are connected. ``values`` should hold each
    fingerprint once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch["members"]).to_numpy(zero_copy_only=False).astype(np.int64)
            members = batch["members"].flatten()
            ids, bits = (members.field(name).to_numpy(zero_copy_only=False) for name in ("id", "fingerprint"))
            for chosen, following in _lanes(sizes):
                own = ids[chosen]
                left, right = close_pairs(bits[chosen].view(np.uint64), following, radius)
                root = local_roots(len(own), left, right)
                linked = np.flatnonzero(root != np.arange(len(root)))
                columns = [pa.array(own[linked]), pa.array(own[root[linked]])]
                yield pa.RecordBatch.from_arrays(columns, ["node", "near"])

    return close_blocks(values, radius, parts, TILE).mapInArrow(compare, "node bigint, near bigint").distinct()


def _lanes(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of like size side by side: positions of their members, and how many of its group follow each."""
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    filled = np.cumsum(sizes[order]) // LANES
    for part in np.split(order, np.flatnonzero(np.diff(filled)) + 1):
        own = sizes[part]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        yield np.repeat(starts[part], own) + within, np.repeat(own, own) - within - 1


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    parts: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: its id, ``fingerprint`` in hex, and ``component_id``, the smallest id of its group.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer. ``parts`` sets how many
    parts the bits are cut into for the search: more parts make blocks smaller and the fingerprints travel
    more often, with the same result; take 6 up to some ten million documents and 8 to 10 beyond.
    Texts without words share fingerprint 0. Rows that repeat an id count as one document. A row without
    id has a fingerprint, and the group of the documents that share it, if any.
    """
    scratch_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    links = links_within(distinct.where("id IS NOT NULL"), radius, parts)
    groups = connected_components(links, "node", "near")
    classes = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4, parts: int = 6) -> DataFrame:
    """One row of each group of near copies, with all its columns unchanged: that of the smallest id, NULL last.

    Groups and rows are told apart by text, not by id alone. So a text stays that has its id in common with a
    copy, and of rows that repeat both id and text only one does. Texts without words are one group.
    """
    scratch_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    values = rows.select(F.col("fingerprint").alias("id"), "fingerprint").distinct()
    groups = connected_components(links_within(values, radius, parts), "node", "near")
    grouped = rows.join(groups, rows["fingerprint"] == groups["node"], "left")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "hash")).alias("first")
    kept = grouped.groupBy(F.coalesce("component", "fingerprint")).agg(first).select("first.id", "first.hash")
    copies = rows.groupBy(F.col("id").alias("own"), F.col("hash").alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    kept = kept.join(copies, F.col("id").eqNullSafe(F.col("own")) & (F.col("hash") == F.col("text")))
    kept = kept.select(F.struct("id", "hash", "copies").alias("_kept")).checkpoint()
    found = docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_kept.id")) & (_text_hash("text") == F.col("_kept.hash")))
    once = found.where("_kept.copies = 1").drop("_kept")
    if kept.where("_kept.copies > 1").isEmpty():
        return once
    return once.union(found.where("_kept.copies > 1").dropDuplicates(["_kept"]).drop("_kept"))
