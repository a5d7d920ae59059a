"""Ranking operators that stay balanced when one group holds a large share of the rows.

``top_k_per_group`` keeps the first k rows of every group by a total order. A full window partitioned
by the group key would send a hot group to one task. For small k Spark's own partial group limit cuts
every task's contribution to k rows per group before the shuffle; for large k rows are first ranked
inside (group, salt) buckets, only the k best of each bucket survive, and the final ranking sees at
most ``salt * k`` rows per group. Either way the result is exact.

``with_global_position`` numbers rows 1..n in a global order without a single-partition window: the
sorted frame is checkpointed (so its partitioning is fixed), per-partition counts give offsets, and
each row adds its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_SALT_BUCKETS = 16


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which should be a total order).

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every task forwards at most k rows per group, so a hot
    group reaches its final task already cut down, and one window suffices. Above that threshold the
    rows are first ranked inside (group, salt) buckets; ``salt_cols`` choose the columns hashed into
    buckets (default: all columns).
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k <= threshold:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    inner = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pruned = salted.withColumn("_inner_rank", F.row_number().over(inner)).where(F.col("_inner_rank") <= k)
    outer = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        pruned.drop("_salt", "_inner_rank")
        .withColumn(rank_col, F.row_number().over(outer).cast("bigint"))
        .where(F.col(rank_col) <= k)
    )


def with_global_position(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Add a 1-based position in the global order ``order`` (ties keep an arbitrary but fixed order)."""
    spark = df.sparkSession
    from driftwood.session import scratch_root

    scratch_root(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row_in_part", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # One row per partition of the checkpointed frame: a bounded, small broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, (F.col("_offset") + F.col("_row_in_part") + F.lit(1)).cast("bigint"))
        .drop("_pid", "_row_in_part", "_offset")
    )
