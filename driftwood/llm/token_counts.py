"""Counting the tokens of a piece-wise BPE vocabulary without making any.

A text's token count is its number of initial symbols less the merges it allows. Merges are found with
a heap of adjacent pairs over a linked list of symbols: the pair of the best score is popped, its right
symbol is unlinked, and the two new neighbour pairs are pushed. A character that the vocabulary lacks
counts once for each of its bytes.

No piece of the vocabulary holds a space mark after another character, so merges never cross from a
word into the next space. Each word with its leading spaces is therefore counted by itself, once per
worker, and its count cached.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Distinct words kept per worker; when full, the cache starts anew.
CACHED_WORDS = 500_000


class WordCounts(dict):
    """Word with its leading space marks -> number of tokens, counted when first asked for."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = count_symbols(word, self.scores)
        return count


def count_symbols(word: str, scores: dict[str, float]) -> int:
    """Symbols left when the best-scored adjacent pair, leftmost first, was joined until none is a piece."""
    size = len(word)
    find, pop, push = scores.get, heapq.heappop, heapq.heappush
    end = [*range(1, size + 1), 0]  # of the symbol that starts here; 0 once it was joined to the one before
    start = [0, *range(size)]  # of the symbol that ends here
    heap = [(-score, i, i + 1, i + 2) for i in range(size - 1) if (score := find(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, right, stop = pop(heap)
        if end[left] != right or end[right] != stop:
            continue
        end[left], end[right], start[stop] = stop, 0, left
        merges += 1
        if (after := end[stop]) and (score := find(word[left:after])) is not None:
            push(heap, (-score, left, stop, after))
        if left and (score := find(word[(before := start[left]) : stop])) is not None:
            push(heap, (-score, before, left, stop))
    unknown = 0
    if not word.isascii():
        unknown = sum(len(c.encode()) - 1 for i, c in enumerate(word) if end[i] == i + 1 and c not in scores)
    return size - merges + unknown


class TokenCounter:
    """Counts the tokens that the library would give for a text, without begin and end tokens."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
        self.normalize = processor.normalize
        self.words = WordCounts(
            {processor.id_to_piece(i): processor.get_score(i) for i in ids if not any(kind(i) for kind in special)}
        )
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.words.scores):
            raise ValueError("this vocabulary has pieces that span words; they can't be counted word by word")
        self.split = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def count(self, text: str | None) -> int:
        return sum(map(self.words.__getitem__, self.split(self.normalize(text)))) if text else 0


@functools.lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """One counter per model and worker, so that its cache serves every task of the worker."""
    return TokenCounter(model)


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, ``n_bytes`` of UTF-8, ``n_tokens``, and whether these exceed ``limit``.

    A NULL or empty text has no bytes and no tokens. Repeated rows and NULL ids are kept as they are;
    other columns are not read. ``model_path`` is read here and its content sent to the workers.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(model.value)
        for batch in batches:
            counts = pa.array([own.count(x.as_py()) for x in batch["text"]], pa.int64())
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], sizes, counts], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
