"""Approximate answers with stated error bounds: distinct editors per site and heavy-hitter pages.

Both read each row once and shuffle only small per-partition summaries, so their cost does not grow
with the number of distinct users or pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.sketches import top_heavy_hitters
from driftwood.sources.tables import load

# HyperLogLog++ target relative standard deviation. 2.5% makes Spark use 2**11 registers (an actual
# error of about 2.3%), so 95% of estimates land within 5% (two standard errors) while each group's
# sketch stays 8 times smaller than at the finest setting, which dominates the cost of this query.
DISTINCT_RSD = 0.025
# Below this estimate a site's distinct users are counted exactly (HLL is not exact there).
EXACT_BELOW = 1000


def approx_distinct_editors(events: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct users per site; sites with a small estimate get an exact count.

    The estimate is one HyperLogLog++ pass. Sites estimated below ``exact_below`` users (which
    includes every site with at most 100) are recounted exactly from (site, user) pairs of those
    sites only, so that second pass shuffles at most ``exact_below`` keys per small site.
    """
    users = events.select("server_name", "user")
    estimate = users.groupBy("server_name").agg(F.approx_count_distinct("user", DISTINCT_RSD).alias("_est"))
    small = estimate.where(F.col("_est") < exact_below).select("server_name")
    exact = (
        users.where(F.col("user").isNotNull())
        .join(small, "server_name", "left_semi")
        .groupBy("server_name", "user")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("server_name")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return estimate.join(exact, "server_name", "left").select(
        "server_name",
        F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est")).cast("bigint").alias("editors"),
    )


def approx_top_titles(events: DataFrame, k: int = 20) -> DataFrame:
    """Heavy-hitter pages (server_name, title) by row count, replays included, in bounded memory.

    Returns up to k pages whose estimated count exceeds N/k; estimates never undercount and
    overcount by less than N/(10k).
    """
    hits = top_heavy_hitters(events.select("server_name", "title"), ["server_name", "title"], k, error_share=0.1)
    return hits.select("server_name", "title", F.col("estimated").cast("bigint").alias("estimated_events"))


def approx_distinct_editors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_editors(load(spark, tables_dir, "change_events"))


def approx_top_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_titles(load(spark, tables_dir, "change_events"))
