"""Jobs that move tables through files and named tables: CSV export and reload, JSON landing,
widening appends, idempotent overwrites and post-load row counts.

Every job writes under a fresh folder of the shared scratch root and reads back what it wrote, so
the returned frame is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.session import new_run_dir, unique_name
from driftwood.sources.files import append_json, export_csv, list_files, read_exported_csv
from driftwood.sources.tables import append_evolving, ensure_schema, load, overwrite_table

# Start of the change-event week and the split points used to cut it into landing batches.
WEEK_START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
HALF_WEEK = WEEK_START + dt.timedelta(days=3, hours=12)
APPEND_SPLIT = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)

SOURCE_TABLES = ("yearly_measures", "change_events", "feed_lines", "landing_files", "raw_responses", "entities", "sites")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "change_events")


def csv_export_fan_out(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Export text-heavy event columns as n headed CSV files, then count records and files."""
    folder = new_run_dir(spark, "csv-fan-out") + "/export"
    cols = ["id", "server_name", "title", "comment", "user", "timestamp"]
    events = _events(spark, tables_dir).select(*cols)
    export_csv(events, folder, files=n)
    schema = T.StructType([events.schema[c] for c in cols])
    rows = read_exported_csv(spark, folder, schema).count()
    files = list_files(spark, folder, glob="*.csv").count()
    return spark.createDataFrame([(rows, files)], "rows bigint, files bigint")


def csv_round_trip_lossless(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    """Write event text columns to CSV and read them back unchanged (id cast back to bigint)."""
    folder = new_run_dir(spark, "csv-round-trip") + "/export"
    cols = ["server_name", "id", "title", "comment", "user"]
    events = _events(spark, tables_dir).select(*cols)
    export_csv(events, folder, files=files)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    back = read_exported_csv(spark, folder, text_schema)
    return back.withColumn("id", F.col("id").cast("bigint")).select(*cols)


def json_append_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the week's events as JSON lines in three batches (the middle one empty) and read back."""
    folder = new_run_dir(spark, "json-landing") + "/raw"
    events = _events(spark, tables_dir)
    cut = int(HALF_WEEK.timestamp())
    batches = [
        events.where(F.col("timestamp") < cut),
        events.where(F.lit(False)),
        events.where(~(F.col("timestamp") < cut) | F.col("timestamp").isNull()),
    ]
    for batch in batches:
        append_json(batch, folder)
    back = spark.read.schema(events.schema).json(folder)
    return back.select("id", "server_name", "timestamp", "title", "comment", "bot", "minor", F.col("meta.id").alias("meta_id"))


def append_evolving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a narrow then a wider, reordered batch to one table by name."""
    namespace = unique_name("append")
    ensure_schema(spark, namespace, new_run_dir(spark, "append-evolving"))
    table = f"{namespace}.events"
    events = _events(spark, tables_dir)
    cut = int(APPEND_SPLIT.timestamp())
    early = events.where(F.col("timestamp") < cut)
    late = events.where(~(F.col("timestamp") < cut) | F.col("timestamp").isNull())
    append_evolving(early.select("id", "server_name", "timestamp", "title"), table)
    append_evolving(late.select("title", "server_name", "id", "timestamp", "user", "bot"), table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select("id", "server_name", "timestamp", "title", "user", "bot")


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a namespace and write the entity list to it twice; one copy remains."""
    namespace = unique_name("lab")
    location = new_run_dir(spark, "overwrite")
    table = f"{namespace}.entities"
    entities = load(spark, tables_dir, "entities")
    for _ in range(2):
        ensure_schema(spark, namespace, location)
        overwrite_table(entities, table)
    return spark.table(table).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("entity_id").alias("distinct_ids")
    )


def table_row_counts(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Rows per named table, as the post-load check."""
    frames = [load(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in SOURCE_TABLES)


def export_reingest_roundtrip(spark: SparkSession, tables_dir: str, files: int = 20) -> DataFrame:
    """Export event columns to 20 CSV files and ingest the folder back with type hints."""
    from driftwood.streaming.ingest import ingest, read_bronze

    root = new_run_dir(spark, "export-reingest")
    cols = ["server_name", "id", "title", "comment", "user", "bot", "timestamp"]
    export_csv(_events(spark, tables_dir).select(*cols), f"{root}/landing", files=files)
    namespace = unique_name("bronze")
    ensure_schema(spark, namespace, f"{root}/warehouse")
    table = f"{namespace}.events_reloaded"
    ingest(
        spark,
        f"{root}/landing",
        table,
        state_dir=f"{root}/state",
        format="csv",
        hints="id BIGINT, bot BOOLEAN, timestamp BIGINT",
        lineage=False,
    )
    return read_bronze(spark, table).select(*cols)
