"""A key for every row of a table whose ids may be NULL or repeated.

Rows are known by their content. Equal ones are numbered, so that each still has a key of its own and reruns
give the same keys. The numbers are counted within the rows' partitions first: no task gets all copies of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwood.session import scratch_root


def content(*columns: Column | str) -> Column:
    """A 128-bit digest of the columns, the same for equal rows."""
    return F.struct(*[F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in enumerate(("first", "second"))])


def with_row_keys(rows: DataFrame, same: str, key: str) -> DataFrame:
    """Adds the bigint column ``key`` from ``same``, the rows' ``content``."""
    scratch_root(rows.sparkSession)
    rows = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(same).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(same, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0").drop("_n")
    own = rows.withColumn("_own", F.row_number().over(Window.partitionBy(same, "_part").orderBy("_part")))
    number = F.col("_own") + F.coalesce("_before", F.lit(0))
    return own.join(before, [same, "_part"], "left").withColumn(key, F.xxhash64(same, number)).drop("_part", "_own", "_before")
