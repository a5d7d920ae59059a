"""Published daily event counts, kept up by one run a day.

Events may be captured days after they happened, and restate counts that were published before. A run reads
only the events captured on its day. It adds to the days these events belong to, and writes one partition for each
of them; days without new events stay as they are. The ids taken in so far are kept the same way, so an event
that is delivered again is not counted twice, and only ids of the days in question are read.

A run overwrites what an earlier attempt for the same day left, so it can be repeated, also after it stopped midway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import new_run_dir
from driftwood.sources.tables import load

COUNTS = "server_name string, added_events bigint, total_events bigint, event_day date, run_day date"
EVENTS = "meta_id string, server_name string, event_day date, run_day date"


def _day(seconds) -> F.Column:
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def captured_events(events: DataFrame) -> DataFrame:
    """``meta_id``, site, ``event_day`` and ``run_day``, the UTC dates on which an event happened and was first captured."""
    captured = F.min(F.unix_seconds("captured_at"))
    found = events.groupBy(F.col("meta.id").alias("meta_id"), "server_name", "timestamp").agg(captured.alias("captured"))
    return found.select("meta_id", "server_name", _day(F.col("timestamp")).alias("event_day"), _day(F.col("captured")).alias("run_day"))


def events_by_run_day(events: DataFrame) -> DataFrame:
    """The rows of :func:`captured_events`, kept as one partition for each ``run_day``, so that a run reads only its own."""
    folder = new_run_dir(events.sparkSession, "captured-events")
    events.write.mode("overwrite").partitionBy("run_day").parquet(folder)
    return events.sparkSession.read.schema(EVENTS).parquet(folder)


def published_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All counts published so far. The count of a site and day in force is that of the latest ``run_day``."""
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts")


def refresh_daily_counts(events: DataFrame, run_day: dt.date, folder: str) -> None:
    """Take in the events of one ``run_day`` (rows as from :func:`captured_events`), in the order of days."""
    spark = events.sparkSession
    for name, schema in (("counts", COUNTS), ("ids", EVENTS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{folder}/{name}")
    today = events.where(F.col("run_day") == F.lit(run_day)).drop("run_day")
    days = [r.event_day for r in today.select("event_day").distinct().collect()]
    before = F.col("event_day").isin(days) & (F.col("run_day") < F.lit(run_day))
    taken = spark.read.schema(EVENTS).parquet(f"{folder}/ids").where(before).select("meta_id", "event_day")
    new = today.join(taken, ["meta_id", "event_day"], "left_anti")
    _write(new.select("meta_id", "server_name", "event_day"), run_day, f"{folder}/ids")

    own = (F.col("event_day").isNull() | F.col("event_day").isin(days)) & (F.col("run_day") == F.lit(run_day))
    new = spark.read.schema(EVENTS).parquet(f"{folder}/ids").where(own)
    added = new.groupBy("server_name", "event_day").agg(F.count(F.lit(1)).alias("added_events"))
    earlier = published_counts(spark, folder).where(before).groupBy("server_name", "event_day").agg(F.max("total_events").alias("earlier"))
    total = F.col("added_events") + F.coalesce("earlier", F.lit(0))
    counts = added.join(earlier, ["server_name", "event_day"], "left").select("server_name", "added_events", total.alias("total_events"), "event_day")
    _write(counts, run_day, f"{folder}/counts")


def _write(rows: DataFrame, run_day: dt.date, path: str) -> None:
    """Overwrite the partitions of this run, and no others."""
    rows = rows.withColumn("run_day", F.lit(run_day)).repartition("event_day", F.pmod(F.xxhash64(*rows.columns), F.lit(8)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day", "run_day").parquet(path)


DAILY_ACTIVITY_REFRESH_SQL = """
WITH events AS (
  SELECT meta.id, server_name, make_timestamp(timestamp * 1000000)::date AS event_day,
    min(captured_at AT TIME ZONE 'UTC')::date AS run_day
  FROM change_events GROUP BY ALL
), added AS (
  SELECT server_name, event_day, run_day, count(*) AS added_events FROM events GROUP BY ALL
)
SELECT *, sum(added_events) OVER (PARTITION BY server_name, event_day ORDER BY run_day)::bigint FROM added
"""


def daily_activity_refresh_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One run for each day on which events were captured, and all counts published by them."""
    folder = folder or new_run_dir(spark, "daily-counts")
    events = events_by_run_day(captured_events(load(spark, tables_dir, "change_events")))
    for row in events.select("run_day").distinct().orderBy("run_day").collect():
        refresh_daily_counts(events, row.run_day, folder)
    return published_counts(spark, folder).select("server_name", "event_day", "run_day", "added_events", "total_events")
