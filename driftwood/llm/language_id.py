"""The language of a text, from the languages that its letter sequences are known in.

The sequences of 2 to 5 characters in each language's words go into one Bloom filter per language. The
filters are bit-sliced: they lie side by side, so that a cell holds one bit for each language, and a lookup gives
all languages that have a sequence as one bit mask. A text's language is the one with the most hits. A full
filter also answers for sequences it doesn't have; as many hits as chance gives it are taken off first.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

ORDERS = (2, 3, 4, 5)
# About so many documents of each language are learned from; the filters' size follows from them.
DOCUMENTS_PER_LANGUAGE = 2000
# A language has a sequence if it is at least this share as frequent there as in any other.
LEAST_SHARE = 0.4
LEAST_COUNT = 2
HASHES = 3
CELLS_PER_SEQUENCE = 8
# Characters looked up at a time.
PIECE = 1 << 20
UNDETERMINED = "und"

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@dataclass
class LanguageFilters:
    languages: list[str]
    cells: np.ndarray  # one row of bytes per cell, one bit per language
    chance: np.ndarray  # for each language how often its filter has a sequence by chance

    def hits(self, hashes: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
        """For each of ``count`` texts and each language the number of its sequences found."""
        found = functools.reduce(np.bitwise_and, (self.cells[at] for at in _places(hashes, len(self.cells))))
        counts = [np.bincount(owners * 256 + column, minlength=count * 256).reshape(count, 256) @ _BITS for column in found.T]
        return np.concatenate(counts, axis=1)[:, : len(self.languages)]


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _places(hashes: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        yield ((hashes + np.uint64(i) * step) & np.uint64(cells - 1)).astype(np.int64)


def _pieces(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """The texts, with their numbers, in groups of about PIECE characters. Longer texts are cut after a space.

    A word of more than PIECE letters is cut too, and loses the few sequences across the cut.
    """
    group, size = [], 0
    for i, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            stop = start + PIECE
            if stop < len(text):
                stop = text.rfind(" ", start, stop) + 1 or stop
            group.append((i, text[start:stop].lower() + " "))
            size += stop - start if stop < len(text) else len(text) - start
            start = stop
            if size >= PIECE:
                yield group
                group, size = [], 0
    if group:
        yield group


def sequences(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the letter sequences of all texts, and the numbers of their texts in order, piece by piece.

    Words are runs of letters in lower case with a space on each side; no sequence goes beyond them.
    """
    for group in _pieces(texts):
        codes = np.frombuffer((" " + "".join(t for _, t in group)).encode("utf-32-le", "surrogatepass"), np.uint32)
        owners = np.repeat([group[0][0], *(i for i, _ in group)], [1, *(len(t) for _, t in group)])
        letter = _letters()[codes]
        kept = letter | np.concatenate([[True], letter[:-1]])
        codes, owners = np.where(letter, codes, 0)[kept].astype(np.uint64), owners[kept]
        hashes, whole = codes + np.uint64(1), np.ones(len(codes), bool)
        for order in range(2, ORDERS[-1] + 1):
            hashes = hashes[:-1] * _STEP + codes[order - 1 :] + np.uint64(1)
            whole = whole[:-1] if order == 2 else whole[:-1] & (codes[order - 2 : -1] != 0)
            if order in ORDERS:
                mixed = hashes[whole]
                mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
                # The last character's text: a sequence may begin with the space after the text before.
                yield mixed ^ (mixed >> np.uint64(29)), owners[order - 1 :][whole]


def fit_filters(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilters:
    """Filters for every value of ``lang_col``, learned from the rows that have one and a text.

    Of a language with more than DOCUMENTS_PER_LANGUAGE documents about so many are used, chosen by a hash of the text.
    """
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((1, 0), np.uint8), np.zeros(0))
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])[F.col("lang")]
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, DOCUMENTS_PER_LANGUAGE / sizes[lang])])[F.col("lang")]
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select(number.alias("lang"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch["lang"].to_numpy()
            for hashes, texts in sequences(batch["text"].to_pylist()):
                own = owners[texts]
                for lang in np.unique(own):
                    found, counts = np.unique(hashes[own == lang], return_counts=True)
                    columns = [pa.array(x) for x in (found.view(np.int64), np.full(len(found), lang, np.int32), counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["sequence", "lang", "times"])

    counted = chosen.mapInArrow(count, "sequence bigint, lang int, times bigint")
    counted = counted.groupBy("sequence", "lang").agg(F.sum("times").alias("times")).where(F.col("times") >= LEAST_COUNT).checkpoint()
    totals = {r.lang: r.times for r in counted.groupBy("lang").agg(F.sum("times").alias("times")).collect()}
    if not totals:
        return LanguageFilters(languages, np.zeros((1, -(-len(languages) // 8)), np.uint8), np.zeros(len(languages)))
    total = F.create_map(*[F.lit(x) for item in totals.items() for x in item])[F.col("lang")]
    rates = counted.groupBy("sequence").agg(F.collect_list(F.struct("lang", (F.col("times") / total).alias("rate"))).alias("rates"))
    highest = F.array_max(F.transform("rates", lambda r: r["rate"]))
    known = F.transform(F.filter("rates", lambda r: r["rate"] >= LEAST_SHARE * F.col("highest")), lambda r: r["lang"])
    table = rates.withColumn("highest", highest).select("sequence", known.alias("known")).toArrow()
    return _filters(languages, table)


def _filters(languages: list[str], table: pa.Table) -> LanguageFilters:
    hashes = table["sequence"].to_numpy().view(np.uint64)
    known = table["known"].combine_chunks()
    lang = known.flatten().to_numpy()
    own = np.repeat(np.arange(len(hashes)), pa.compute.list_value_length(known).to_numpy())
    cells = np.zeros((1 << (CELLS_PER_SEQUENCE * len(hashes)).bit_length(), -(-len(languages) // 8)), np.uint8)
    for at in _places(hashes[own], len(cells)):
        np.bitwise_or.at(cells, (at, lang // 8), (1 << (lang % 8)).astype(np.uint8))
    full = np.concatenate([np.bincount(column, minlength=256) @ _BITS for column in cells.T]) / len(cells)
    return LanguageFilters(languages, cells, full[: len(languages)] ** HASHES)


def predict_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """The rows with ``lang_pred`` and ``score`` at the end, in place of any such columns.

    The score, from 0 to 1, is the share of the text's letter sequences that the language has. It is ``und``
    with a score of 0 if the text is NULL or has no letter, or if no language was learned. Between equal languages the
    first by name is taken.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _predict(shared.value, batch[text_col].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, languages, scores], [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def _predict(filters: LanguageFilters, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
    count = len(texts)
    hits, total = np.zeros((count, len(filters.languages))), np.zeros(count)
    if filters.languages:
        for hashes, owners in sequences(texts):
            first = owners[0] if len(owners) else 0
            own = int(owners[-1] - first + 1) if len(owners) else 0
            hits[first : first + own] += filters.hits(hashes, owners - first, own)
            total[first : first + own] += np.bincount(owners - first, minlength=own)
    known = total > 0
    expected = total[:, None] * filters.chance
    shares = np.clip((hits - expected) / np.maximum(total[:, None] - expected, 1e-9), 0, 1)
    best = shares.argmax(axis=1) if filters.languages else np.zeros(count, int)
    languages = [filters.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    scores = shares[np.arange(count), best] * known if filters.languages else np.zeros(count)
    return pa.array(languages, pa.string()), pa.array(scores, pa.float64())
