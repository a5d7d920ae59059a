"""Analytics over the recent-change event feed (``change_events``) and the site list.

Events arrive with replays: exact copies of earlier rows. An event is identified by ``meta.id``;
queries that speak of *distinct events* collapse copies first, with a partial (map-side) aggregation
so a heavily replayed id shrinks before it is shuffled. Event time is ``timestamp`` in Unix seconds;
hours and minutes are cut in UTC arithmetic, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.hashing import fnv1a64_unit
from driftwood.operators.ranking import top_k_per_group
from driftwood.operators.relational import preview, top_k
from driftwood.sources.tables import load, overwrite_table

EVENT_COLUMNS = ("id", "server_name", "type", "namespace", "title", "user", "bot", "minor", "timestamp")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "change_events")


def distinct_events(events: DataFrame, *cols: str) -> DataFrame:
    """One row per ``meta.id`` with the requested columns (copies are identical, so any copy will do).

    Only ``meta.id`` and ``cols`` are read from the scan.
    """
    return events.select(F.col("meta.id").alias("meta_id"), *cols).distinct()


def event_time(seconds_col: str = "timestamp"):
    """Unix seconds as a timestamp instant."""
    return F.timestamp_seconds(F.col(seconds_col))


def utc_floor(seconds_col: str, unit_seconds: int):
    """Event time truncated to a whole number of ``unit_seconds`` since the epoch (UTC hours, minutes)."""
    return F.timestamp_seconds(F.floor(F.col(seconds_col) / F.lit(unit_seconds)) * F.lit(unit_seconds))


# --- row counts ------------------------------------------------------------------------------


def event_activity(events: DataFrame) -> DataFrame:
    """Rows per (server_name, bot), replays included, largest first."""
    return (
        events.groupBy("server_name", "bot").agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc())
    )


EVENT_ACTIVITY_SQL = """
SELECT server_name, bot, count(*) AS count
FROM change_events GROUP BY server_name, bot ORDER BY count DESC
"""


def events_by_namespace_type(events: DataFrame) -> DataFrame:
    """Rows and minor edits per (namespace, type); NULL keys form their own groups."""
    return events.groupBy("namespace", "type").agg(
        F.count(F.lit(1)).alias("count"), F.count(F.when(F.col("minor"), 1)).alias("minor_edits")
    )


EVENTS_BY_NAMESPACE_TYPE_SQL = """
SELECT namespace, type, count(*) AS count, count(CASE WHEN minor THEN 1 END) AS minor_edits
FROM change_events GROUP BY namespace, type
"""


def replayed_event_report(events: DataFrame) -> DataFrame:
    """Per site: distinct events, rows, events delivered more than once and the extra rows."""
    per_event = events.groupBy("server_name", F.col("meta.id").alias("meta_id")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_event.groupBy("server_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("_n").alias("rows"),
            F.count(F.when(F.col("_n") > 1, 1)).alias("replayed_events"),
        )
        .withColumn("extra_rows", F.col("rows") - F.col("events"))
    )


REPLAYED_EVENT_REPORT_SQL = """
WITH per_event AS (
  SELECT server_name, meta.id AS meta_id, count(*) AS n FROM change_events GROUP BY server_name, meta.id
)
SELECT server_name, count(*) AS events, sum(n) AS rows,
       count(CASE WHEN n > 1 THEN 1 END) AS replayed_events, sum(n) - count(*) AS extra_rows
FROM per_event GROUP BY server_name
"""


# --- distinct-event analytics ------------------------------------------------------------------


def events_silver(events: DataFrame) -> DataFrame:
    """The cleaned event table: one row per ``meta.id`` with event time as a timestamp."""
    return distinct_events(events, *EVENT_COLUMNS).select(
        "meta_id",
        "id",
        "server_name",
        "type",
        "namespace",
        "title",
        "user",
        "bot",
        "minor",
        event_time("timestamp").alias("event_time"),
    )


EVENTS_SILVER_DEDUP_SQL = """
SELECT DISTINCT meta.id AS meta_id, id, server_name, type, namespace, title, "user", bot, minor,
       to_timestamp(timestamp) AS event_time
FROM change_events
"""


def bot_share_by_server(events: DataFrame) -> DataFrame:
    """Distinct events, bot events and their share per site, highest share first."""
    return (
        distinct_events(events, "server_name", "bot")
        .groupBy("server_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("bot"), 1)).alias("bot_events"))
        .withColumn("bot_share", F.col("bot_events").cast("double") / F.col("events"))
        .orderBy(F.col("bot_share").desc(), F.col("server_name").asc())
    )


BOT_SHARE_BY_SERVER_SQL = """
WITH ev AS (SELECT DISTINCT meta.id AS meta_id, server_name, bot FROM change_events)
SELECT server_name, count(*) AS events, count(CASE WHEN bot THEN 1 END) AS bot_events,
       count(CASE WHEN bot THEN 1 END)::DOUBLE / count(*) AS bot_share
FROM ev GROUP BY server_name ORDER BY bot_share DESC, server_name ASC
"""


def top_editors_per_server(events: DataFrame, k: int = 5) -> DataFrame:
    """The k non-bot users with most distinct edits on each site (ties by user ascending)."""
    edits = (
        distinct_events(events.where((F.col("type") == "edit") & (F.col("bot") == F.lit(False))), "server_name", "user")
        .groupBy("server_name", "user")
        .agg(F.count(F.lit(1)).alias("edits"))
    )
    ranked = top_k_per_group(
        edits, ["server_name"], [F.col("edits").desc(), F.col("user").asc_nulls_first()], k, salt_cols=["user"]
    )
    return ranked.select("server_name", "rank", "user", "edits")


TOP_EDITORS_PER_SERVER_SQL = """
WITH ev AS (
  SELECT DISTINCT meta.id AS meta_id, server_name, "user" FROM change_events WHERE type = 'edit' AND bot = false
), counts AS (
  SELECT server_name, "user", count(*) AS edits FROM ev GROUP BY server_name, "user"
), ranked AS (
  SELECT server_name, row_number() OVER (PARTITION BY server_name ORDER BY edits DESC, "user" ASC NULLS FIRST) AS rank,
         "user", edits FROM counts
)
SELECT server_name, rank, "user", edits FROM ranked WHERE rank <= 5
"""


def page_event_counts(events: DataFrame) -> DataFrame:
    """Distinct events per page (server_name, title)."""
    return (
        events.select("server_name", "title", F.col("meta.id").alias("meta_id"))
        .distinct()
        .groupBy("server_name", "title")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def top_titles(events: DataFrame, k: int = 10) -> DataFrame:
    """The k pages with most distinct events; ties by server_name, then title (binary order)."""
    return top_k(page_event_counts(events), "events", k, tie_break=["server_name", "title"])


TOP_TITLES_SQL = """
WITH ev AS (SELECT DISTINCT server_name, title, meta.id AS meta_id FROM change_events)
SELECT server_name, title, count(*) AS events FROM ev
GROUP BY server_name, title ORDER BY events DESC, server_name ASC, title ASC LIMIT 10
"""


def edits_by_language(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct events per (site language, family), joined to the fixed site list.

    Spark broadcasts the site list while it is small enough.
    """
    ev = distinct_events(events, "server_name", "bot")
    joined = ev.join(sites.select("server_name", "lang", "family"), "server_name")
    return joined.groupBy("lang", "family").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("bot"), 1)).alias("bot_events"),
        F.countDistinct("server_name").alias("sites"),
    )


EDITS_BY_LANGUAGE_SQL = """
WITH ev AS (SELECT DISTINCT meta.id AS meta_id, server_name, bot FROM change_events)
SELECT s.lang, s.family, count(*) AS events, count(CASE WHEN ev.bot THEN 1 END) AS bot_events,
       count(DISTINCT ev.server_name) AS sites
FROM ev JOIN sites s ON ev.server_name = s.server_name
GROUP BY s.lang, s.family
"""


def hourly_edit_counts(events: DataFrame) -> DataFrame:
    """Distinct events per (site, type, UTC hour of event time)."""
    ev = distinct_events(events, "server_name", "type", "timestamp")
    return (
        ev.withColumn("hour", utc_floor("timestamp", 3600))
        .groupBy("server_name", "type", "hour")
        .agg(F.count(F.lit(1)).alias("events"))
    )


HOURLY_EDIT_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT meta.id AS meta_id, server_name, type, timestamp FROM change_events)
SELECT server_name, type, to_timestamp((timestamp // 3600) * 3600) AS hour, count(*) AS events
FROM ev GROUP BY ALL
"""


def capture_lag_by_server(events: DataFrame) -> DataFrame:
    """Seconds from event time to capture per site: mean, max and events later than one hour."""
    ev = distinct_events(events, "server_name", "timestamp", "captured_at")
    lag = F.unix_micros(F.col("captured_at")) / F.lit(1e6) - F.col("timestamp").cast("double")
    return (
        ev.withColumn("_lag", lag)
        .groupBy("server_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("_lag").alias("mean_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("_lag") > 3600, 1)).alias("late_events"),
        )
    )


CAPTURE_LAG_BY_SERVER_SQL = """
WITH ev AS (
  SELECT DISTINCT meta.id AS meta_id, server_name,
         epoch_us(captured_at) / 1e6 - timestamp AS lag FROM change_events
)
SELECT server_name, count(*) AS events, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       count(CASE WHEN lag > 3600 THEN 1 END) AS late_events
FROM ev GROUP BY server_name
"""


def page_size_change_by_namespace(events: DataFrame) -> DataFrame:
    """Net, added and removed bytes of distinct events per (site, namespace).

    A NULL old length (a new page) counts as 0; events without a new length are left out.
    """
    ev = distinct_events(events, "server_name", "namespace", "length")
    delta = F.col("length.new") - F.coalesce(F.col("length.old"), F.lit(0))
    return (
        ev.where(F.col("length").isNotNull() & F.col("length.new").isNotNull())
        .withColumn("_d", delta)
        .groupBy("server_name", "namespace")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("_d").alias("net_bytes"),
            F.sum(F.when(F.col("_d") > 0, F.col("_d")).otherwise(0)).alias("added_bytes"),
            F.sum(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0)).alias("removed_bytes"),
        )
    )


PAGE_SIZE_CHANGE_BY_NAMESPACE_SQL = """
WITH ev AS (
  SELECT DISTINCT meta.id AS meta_id, server_name, namespace,
         length.new - coalesce(length.old, 0) AS d
  FROM change_events WHERE length IS NOT NULL AND length.new IS NOT NULL
)
SELECT server_name, namespace, count(*) AS events, sum(d) AS net_bytes,
       sum(CASE WHEN d > 0 THEN d ELSE 0 END) AS added_bytes,
       sum(CASE WHEN d < 0 THEN -d ELSE 0 END) AS removed_bytes
FROM ev GROUP BY server_name, namespace
"""


def preview_tagged(events: DataFrame, n: int = 5, tag: str = "preview") -> DataFrame:
    """The first n events by (server_name, id, meta.id), renamed and tagged with a constant."""
    rows = preview(
        events.select("server_name", "id", "title", F.col("meta.id").alias("meta_id")),
        n,
        order_by=["server_name", "id", "meta_id"],
    )
    return rows.select(
        F.col("server_name").alias("site"),
        F.col("id").alias("change_id"),
        F.col("title").alias("page"),
        F.lit(tag).alias("source_tag"),
    )


PREVIEW_TAGGED_SQL = """
SELECT server_name AS site, id AS change_id, title AS page, 'preview' AS source_tag
FROM change_events ORDER BY server_name NULLS FIRST, id NULLS FIRST, meta.id NULLS FIRST LIMIT 5
"""


def event_sample(events: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Distinct events whose FNV-1a hash of ``meta.id`` over 2**64 is below ``fraction``.

    The hash test runs before de-duplication: it depends only on the id, so filtering first is
    equivalent and shrinks the shuffle by the sampling fraction.
    """
    picked = events.select(F.col("meta.id").alias("meta_id"), "server_name", "id", "timestamp")
    sampled = picked.where(fnv1a64_unit("meta_id") < F.lit(fraction))
    return sampled.groupBy("meta_id").agg(
        F.first("server_name").alias("server_name"), F.first("id").alias("id"), F.first("timestamp").alias("timestamp")
    )


# --- jobs --------------------------------------------------------------------------------------


def event_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_activity(_events(spark, tables_dir))


def events_by_namespace_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_by_namespace_type(_events(spark, tables_dir))


def replayed_event_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_event_report(_events(spark, tables_dir))


def events_silver_dedup_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the cleaned event table (replacing earlier content) and return it as stored."""
    from driftwood.session import new_run_dir, unique_name
    from driftwood.sources.tables import ensure_schema

    if table is None:
        namespace = unique_name("silver")
        ensure_schema(spark, namespace, new_run_dir(spark, "silver"))
        table = f"{namespace}.change_events"
    overwrite_table(events_silver(_events(spark, tables_dir)), table)
    return spark.read.table(table)


def bot_share_by_server_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_share_by_server(_events(spark, tables_dir))


def top_editors_per_server_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_editors_per_server(_events(spark, tables_dir))


def top_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles(_events(spark, tables_dir))


def edits_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edits_by_language(_events(spark, tables_dir), load(spark, tables_dir, "sites"))


def hourly_edit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_edit_counts(_events(spark, tables_dir))


def capture_lag_by_server_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_lag_by_server(_events(spark, tables_dir))


def page_size_change_by_namespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_size_change_by_namespace(_events(spark, tables_dir))


def preview_tagged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_tagged(_events(spark, tables_dir))


def event_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_sample(_events(spark, tables_dir))
