"""Working sessions of editors: edits with no long pause between them.

One busy account may hold a large share of all edits. Its times are therefore compared inside stretches of
a day first; only the first and last time of what belongs together there is compared across stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwood.plans.events import distinct_events
from driftwood.sources.tables import load

SESSION_GAP_SECONDS = 3600
STRETCH_SECONDS = 86_400


def edit_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per site and user: sessions of edits and new pages, with their first and last time, edits and distinct pages.

    A session ends when the next edit comes more than ``gap_seconds`` later. Bots' edits don't count, nor do copies of an
    event.
    """
    people = events.where(F.col("type").isin("edit", "new") & ~F.col("bot"))
    edits = distinct_events(people, "server_name", "user", "title", "timestamp")
    pages = edits.groupBy(F.struct("server_name", "user").alias("who"), "timestamp", "title").agg(F.count(F.lit(1)).alias("edits"))

    times = pages.select("who", "timestamp").distinct().withColumn("stretch", F.floor(F.col("timestamp") / STRETCH_SECONDS))
    inside = Window.partitionBy("who", "stretch").orderBy("timestamp")
    pause = F.col("timestamp") - F.lag("timestamp").over(inside)
    # ``part``: when the run of edits without a pause began within this stretch.
    times = times.withColumn("began", F.when(pause.isNull() | (pause > gap_seconds), F.col("timestamp")))
    times = times.select("who", "timestamp", F.max("began").over(inside).alias("part"))

    parts = times.groupBy("who", "part").agg(F.max("timestamp").alias("last"))
    across = Window.partitionBy("who").orderBy("part")
    pause = F.col("part") - F.lag("last").over(across)
    parts = parts.withColumn("began", F.when(pause.isNull() | (pause > gap_seconds), F.col("part")))
    parts = parts.select("who", "part", F.max("began").over(across).alias("session"))

    placed = pages.join(times, ["who", "timestamp"]).join(parts, ["who", "part"])
    return placed.groupBy("who", "session").agg(
        F.max("timestamp").alias("last"), F.sum("edits").alias("edits"), F.count_distinct("title").alias("pages")
    ).select(
        "who.server_name",
        "who.user",
        F.timestamp_seconds("session").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"),
        "edits",
        "pages",
    )


EDIT_SESSIONS_SQL = f"""
WITH edits AS (
  SELECT DISTINCT meta.id, server_name, "user", title, timestamp AS happened
  FROM change_events WHERE type IN ('edit', 'new') AND NOT bot
), steps AS (
  SELECT *, coalesce(happened - lag(happened) OVER w > {SESSION_GAP_SECONDS}, true)::int AS starts
  FROM edits WINDOW w AS (PARTITION BY server_name, "user" ORDER BY happened)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY server_name, "user" ORDER BY happened) AS session FROM steps
)
SELECT server_name, "user", make_timestamp(min(happened) * 1000000), make_timestamp(max(happened) * 1000000),
  count(*), count(DISTINCT title)
FROM numbered GROUP BY server_name, "user", session
"""


def edit_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_sessions(load(spark, tables_dir, "change_events"))
