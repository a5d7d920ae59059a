"""Bounded-memory sketches, merged with Spark shuffles.

Heavy hitters (Misra-Gries / frequent items)
-------------------------------------------
Every partition keeps at most ``m`` counters. Input arrives in Arrow batches; each batch is first
counted exactly (vectorised), then merged into the partition's summary with the mergeable-summary
rule: add counts, and when more than ``m`` keys remain, subtract the ``(m+1)``-th largest count from
all and drop the keys that fall to zero. The subtracted total ``D`` of a partition bounds how much any
key's count there was under-stated, and a key missing from the summary occurred at most ``D`` times.

The per-partition summaries (at most ``m`` rows each) are then combined with an ordinary
``groupBy``: ``estimate(x) = sum of summary counts of x + sum of all D``. Every estimate is at least
the true count and exceeds it by at most ``N / (m + 1)`` for N input rows. Only ``m`` rows per
partition are shuffled, however many distinct keys the data holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Row kinds in a partition summary: a counted key, the partition's total decrement, its row count.
KIND_KEY, KIND_DECREMENT, KIND_ROWS = 0, 1, 2


def _summaries(keys: Sequence[str], m: int):
    def run(batches):
        import pandas as pd

        summary = None
        decrement = 0
        seen = 0
        for pdf in batches:
            if pdf.empty:
                continue
            seen += len(pdf)
            counts = pdf.groupby(list(keys), dropna=False, sort=False).size().rename("n").reset_index()
            merged = counts if summary is None else pd.concat([summary, counts], ignore_index=True)
            merged = merged.groupby(list(keys), dropna=False, sort=False)["n"].sum().reset_index()
            if len(merged) > m:
                cut = int(merged["n"].nlargest(m + 1).iloc[-1])
                decrement += cut
                merged["n"] = merged["n"] - cut
                merged = merged[merged["n"] > 0]
            summary = merged
        out = summary if summary is not None else pd.DataFrame({k: [] for k in keys} | {"n": []})
        out = out.assign(_kind=KIND_KEY)
        tail = pd.DataFrame({k: [None, None] for k in keys} | {"n": [decrement, seen], "_kind": [KIND_DECREMENT, KIND_ROWS]})
        yield pd.concat([out, tail], ignore_index=True)[[*keys, "n", "_kind"]]

    return run


def partition_summaries(df: DataFrame, keys: Sequence[str], counters: int) -> tuple[DataFrame, int, int]:
    """The per-partition summaries (persisted), the summed decrement and the number of input rows.

    One pass over the input; only the small summaries are kept and aggregated afterwards.
    """
    picked = df.select(*keys)
    out_schema = T.StructType(
        [picked.schema[k] for k in keys] + [T.StructField("n", T.LongType()), T.StructField("_kind", T.IntegerType())]
    )
    parts = picked.mapInPandas(_summaries(list(keys), counters), out_schema).persist()
    totals = parts.where(F.col("_kind") != KIND_KEY).groupBy("_kind").agg(F.sum("n").alias("n")).collect()
    by_kind = {r["_kind"]: int(r["n"] or 0) for r in totals}
    return parts.where(F.col("_kind") == KIND_KEY), by_kind.get(KIND_DECREMENT, 0), by_kind.get(KIND_ROWS, 0)


def heavy_hitters(df: DataFrame, keys: Sequence[str], counters: int) -> DataFrame:
    """Over-estimated counts for the frequent keys: ``true <= estimated <= true + N/(counters+1)``.

    Returns (keys..., estimated). Keys that are absent may still have occurred up to the error bound.
    """
    parts, decrement, _ = partition_summaries(df, keys, counters)
    counts = parts.groupBy(*keys).agg(F.sum("n").alias("_n"))
    return counts.select(*keys, (F.col("_n") + F.lit(decrement)).alias("estimated"))


def top_heavy_hitters(df: DataFrame, keys: Sequence[str], k: int, error_share: float = 0.1) -> DataFrame:
    """Up to k keys whose count may exceed N/k, with estimates off by at most ``error_share * N/k``.

    Every key with a true count above N/k is returned; none whose true count is below
    ``(1 - error_share) * N/k`` can reach the threshold. Ties are broken by the keys ascending.
    The row count N comes from the same pass that builds the summaries.
    """
    counters = int(k / error_share) + 1
    parts, decrement, total = partition_summaries(df, keys, counters)
    hits = parts.groupBy(*keys).agg((F.sum("n") + F.lit(decrement)).alias("estimated"))
    chosen = hits.where(F.col("estimated") * F.lit(k) > F.lit(total))
    return chosen.orderBy(F.col("estimated").desc(), *[F.col(c).asc() for c in keys]).limit(k).select(*keys, "estimated")
