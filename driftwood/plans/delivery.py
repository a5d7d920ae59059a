"""Watching deliveries: gaps and pauses of feed captures, and files that reach an ingest late.

A capture or an ingest may hold a large share of all rows. Neighbouring rows are therefore compared inside
stretches of a capture first; only each stretch's first and last value are compared across stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwood.sources.tables import load

PAUSE_SECONDS = 15
# Length of a stretch: lines by number, and microseconds by arrival.
STRETCH_LINES = 100_000
STRETCH_MICROS = 3_600_000_000


def _neighbours(rows: DataFrame, value: Column, stretch: int) -> DataFrame:
    """``capture_id``, ``before`` and ``value`` for each distinct value; ``before`` is NULL for the first."""
    values = rows.select("capture_id", value.alias("value")).distinct().withColumn("stretch", F.floor(F.col("value") / stretch))
    inside = Window.partitionBy("capture_id", "stretch").orderBy("value")
    within = values.withColumn("before", F.lag("value").over(inside))
    ends = values.groupBy("capture_id", "stretch").agg(F.min("value").alias("value"), F.max("value").alias("last"))
    across = ends.withColumn("before", F.lag("last").over(Window.partitionBy("capture_id").orderBy("stretch")))
    columns = ("capture_id", "before", "value")
    return within.where("before IS NOT NULL").select(*columns).union(across.select(*columns))


def capture_gap_report(receipts: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Per capture: lines received and missing, the gaps they form, and pauses longer than the threshold."""
    step = F.col("value") - F.coalesce("before", F.lit(-1))
    lines = _neighbours(receipts, F.col("seq"), STRETCH_LINES).groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("received_lines"), F.sum(step - 1).alias("missing_lines"), F.count_if(step > 1).alias("gaps")
    )
    pause = F.col("value") - F.col("before")
    long = pause > pause_seconds * 1_000_000
    pauses = _neighbours(receipts, F.unix_micros("received_at"), STRETCH_MICROS).groupBy("capture_id").agg(
        F.count_if(long).alias("pauses"), (F.coalesce(F.sum(F.when(long, pause)), F.lit(0)) / 1e6).alias("paused_seconds")
    )
    return lines.join(pauses, "capture_id")


CAPTURE_GAP_REPORT_SQL = f"""
WITH lines AS (
  SELECT capture_id, seq, lag(seq, 1, -1) OVER (PARTITION BY capture_id ORDER BY seq) AS before
  FROM (SELECT DISTINCT capture_id, seq FROM feed_receipts)
), times AS (
  SELECT capture_id, epoch_us(received_at)
    - lag(epoch_us(received_at)) OVER (PARTITION BY capture_id ORDER BY received_at) AS pause
  FROM feed_receipts
), gaps AS (
  SELECT capture_id, count(*) AS received_lines, max(seq) + 1 - count(*) AS missing_lines,
    count(*) FILTER (seq - before > 1) AS gaps
  FROM lines GROUP BY capture_id
), pauses AS (
  SELECT capture_id, count(*) FILTER (pause > {PAUSE_SECONDS} * 1000000) AS pauses,
    coalesce(sum(pause) FILTER (pause > {PAUSE_SECONDS} * 1000000), 0) / 1e6 AS paused_seconds
  FROM times GROUP BY capture_id
)
SELECT capture_id, received_lines, missing_lines, gaps, pauses, paused_seconds FROM gaps JOIN pauses USING (capture_id)
"""


def late_file_audit(log: DataFrame) -> DataFrame:
    """Files older than the newest file that an earlier batch of the same ingest had read already."""
    files = log.select("ingest_id", "batch_id", "source_filename", "modified_at").distinct()
    newest = files.groupBy("ingest_id", "batch_id").agg(F.max("modified_at").alias("newest"))
    earlier = Window.partitionBy("ingest_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.select("ingest_id", "batch_id", F.max("newest").over(earlier).alias("newest_earlier"))
    late = files.join(newest, ["ingest_id", "batch_id"]).where("modified_at < newest_earlier")
    behind = (F.unix_micros("newest_earlier") - F.unix_micros("modified_at")) / 1e6
    return late.select("ingest_id", "batch_id", "source_filename", "modified_at", "newest_earlier", behind.alias("behind_seconds"))


LATE_FILE_AUDIT_SQL = """
WITH files AS (SELECT DISTINCT ingest_id, batch_id, source_filename, modified_at FROM ingest_log),
judged AS (
  SELECT *, max(modified_at) OVER (
    PARTITION BY ingest_id ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier
  FROM files
)
SELECT ingest_id, batch_id, source_filename, modified_at, newest_earlier,
  (epoch_us(newest_earlier) - epoch_us(modified_at)) / 1e6 AS behind_seconds
FROM judged WHERE modified_at < newest_earlier
"""


def capture_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_gap_report(load(spark, tables_dir, "feed_receipts"))


def late_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_file_audit(load(spark, tables_dir, "ingest_log"))
