"""Scheduled jobs: the bronze layer over a landing area, and a silver upsert fed from bronze batches.

``run_bronze_job`` is the unattended entry point: it creates the bronze, silver and gold namespaces
if missing, then ingests every landing directory that holds a supported format into its own bronze
table, with its own checkpoint and schema state. Some directories are ingested at the same time, since
small batches leave most of a cluster idle. A directory without a supported format is reported
and skipped; a directory whose ingest fails is reported and does not stop the others, and the job
raises at the end so the scheduler sees the failure.

Run it from the command line::

    python -m driftwood.streaming.jobs --landing /mnt/landing --state /mnt/state/bronze \
        [--namespace-prefix prod_] [--max-files-per-trigger 50]
"""

from __future__ import annotations

import argparse
import hashlib
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.names import clean_name
from driftwood.sources.files import FormatDetectionError, detect_format
from driftwood.sources.tables import ensure_schema, quote_ident
from driftwood.streaming.ingest import DEFAULT_RESCUE_COLUMN, MAX_FILES_PER_BATCH, few_listing_tasks, ingest
from driftwood.streaming.schema_log import HadoopFiles

LAYERS = ("bronze", "silver", "gold")


@dataclass
class DirectoryRun:
    landing_dir: str
    format: str | None
    files: int
    rows: int
    table: str | None
    error: str | None = None


class BronzeJobError(RuntimeError):
    """One or more landing directories failed; the others were ingested."""

    def __init__(self, runs: list[DirectoryRun]):
        self.runs = runs
        failed = [r for r in runs if r.error and r.format]
        super().__init__(f"{len(failed)} landing directories failed: " + "; ".join(f"{r.landing_dir}: {r.error}" for r in failed))


def create_layers(spark: SparkSession, prefix: str = "", location_root: str | None = None) -> list[str]:
    """Create the bronze, silver and gold namespaces if missing; returns their names."""
    names = []
    for layer in LAYERS:
        name = f"{prefix}{layer}"
        ensure_schema(spark, name, f"{location_root.rstrip('/')}/{name}" if location_root else None)
        names.append(name)
    return names


def landing_directories(spark: SparkSession, landing_root: str) -> list[str]:
    """The immediate subdirectories of a landing root (metadata listing)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    dirs = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return sorted(d for d in dirs if not d.startswith(("_", ".")))


def table_name_for(directory: str) -> str:
    """The table of a landing directory: its name, or a cleaned name with a digest of the original.

    The digest keeps directories apart that differ only in characters that a table name can't have.
    """
    name = clean_name(directory, 0).replace("[", "_").replace("]", "_").replace("%", "_").lower()
    return name if name == directory else f"{name}_{hashlib.sha256(directory.encode()).hexdigest()[:8]}"


def run_bronze_job(
    spark: SparkSession,
    landing_root: str,
    state_root: str,
    *,
    namespace_prefix: str = "",
    location_root: str | None = None,
    directories: Sequence[str] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_BATCH,
    infer_types: bool = True,
    raise_on_failure: bool = True,
    concurrent: int = 4,
) -> list[DirectoryRun]:
    """Ingest each landing directory with a supported format into ``<prefix>bronze.<directory>``.

    Up to ``concurrent`` directories are ingested at the same time.
    """
    bronze = create_layers(spark, namespace_prefix, location_root)[0]

    def run(name: str) -> DirectoryRun:
        source = f"{landing_root.rstrip('/')}/{name}/"
        try:
            fmt = detect_format(spark, source)
        except FormatDetectionError as exc:
            return DirectoryRun(name, None, 0, 0, None, str(exc))
        table = f"{bronze}.{table_name_for(name)}"
        try:
            result = ingest(
                spark,
                source,
                table,
                state_dir=f"{state_root.rstrip('/')}/{table_name_for(name)}",
                format=fmt,
                infer_types=infer_types,
                rescued_column=DEFAULT_RESCUE_COLUMN,
                max_files_per_trigger=max_files_per_trigger,
                transform=transform,
            )
            return DirectoryRun(name, fmt, result.files, result.rows, table)
        except Exception as exc:
            return DirectoryRun(name, fmt, 0, 0, table, f"{type(exc).__name__}: {exc}")

    names = directories if directories is not None else landing_directories(spark, landing_root)
    with few_listing_tasks(spark), ThreadPoolExecutor(concurrent) as pool:
        # Each thread keeps the caller's job group and other local properties.
        runs = [r.result() for r in [pool.submit(inheritable_thread_target(spark)(run), name) for name in names]]
    if raise_on_failure and any(r.error and r.format for r in runs):
        raise BronzeJobError(runs)
    return runs


# --- composed ingest jobs --------------------------------------------------------------------------

# Type hints of the ten change-event fields landed from a feed capture.
EVENT_HINTS = (
    "id BIGINT, type STRING, title STRING, namespace BIGINT, comment STRING, user STRING, "
    "bot BOOLEAN, minor BOOLEAN, server_name STRING, timestamp BIGINT"
)


def bronze_ingest(spark: SparkSession, source: str, table: str, state_dir: str, **options):
    """Detect the landing format, clean names, add lineage and append new files to a bronze table.

    Types are inferred once and remembered in the schema log; values that do not fit go to
    ``_rescued_data``. Extra ``options`` pass through to :func:`driftwood.streaming.ingest.ingest`.
    """
    kwargs = dict(infer_types=True, rescued_column=DEFAULT_RESCUE_COLUMN)
    kwargs.update(options)
    return ingest(spark, source, table, state_dir=state_dir, **kwargs)


def reload_export(
    spark: SparkSession,
    rows: DataFrame,
    landing: str,
    target: str,
    state_dir: str,
    files: int = 1000,
    max_files_per_trigger: int = 50,
):
    """Export rows as ``files`` headed CSV files (overwriting ``landing``) and ingest them into ``target``.

    The ingest reads at most ``max_files_per_trigger`` files per micro-batch and remembers what it
    read, so a later file landing in ``landing`` (a subfolder included) is the only thing the next
    call reads, and a wider file widens the target.
    """
    from driftwood.sources.files import export_csv

    export_csv(rows, landing, files=files)
    return ingest(spark, landing, target, state_dir=state_dir, format="csv", max_files_per_trigger=max_files_per_trigger)


def event_feed_ingest(
    spark: SparkSession,
    lines: DataFrame,
    landing: str,
    table: str,
    state_dir: str,
    limit: int | None = 20,
    **options,
):
    """Decode captured feed lines, land the first ``limit`` valid events of each capture as JSON lines,
    and ingest the landing folder with the ten event type hints, inferred types for other fields, schema evolution, rescue and an
    ``ingested_at`` processing time. A capture that keeps no event writes nothing.
    """
    from driftwood.plans.feed import feed_capture_events
    from driftwood.sources.files import append_json

    append_json(feed_capture_events(lines, limit), landing)
    kwargs = dict(
        format="json",
        hints=EVENT_HINTS,
        infer_types=True,
        rescued_column=DEFAULT_RESCUE_COLUMN,
        transform=lambda df: df.withColumn("ingested_at", F.current_timestamp()),
    )
    kwargs.update(options)
    return ingest(spark, landing, table, state_dir=state_dir, **kwargs)


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, timeout: float | None = None) -> None:
    """Append a stream to a table (created if needed) until the available input is drained."""
    query = stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).toTable(table)
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"stream into {table} did not drain in time")
    if query.exception() is not None:
        raise query.exception()


# --- silver: per (entity, year) means, upserted batch by batch ------------------------------------

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("value_sum", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)


class MeasureSilverUpsert:
    """Upsert bronze measure batches into a silver table of per (entity, year) means.

    Each bronze batch is reduced to per-key sums and counts and merged into the previous silver
    version; the result is written as version ``v=<batch id>`` and the table is pointed at it. A
    replayed batch recomputes the same version from the same base, so the upsert is idempotent.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, entity: str = "entity", year: str = "year", value: str = "emissions_total_per_capita"):
        self.table, self.root = table, root.rstrip("/")
        self.cols = (entity, year, value)
        self.files = HadoopFiles(spark)
        self._published: set[int] | None = None

    def _versions(self) -> list[int]:
        out = []
        for name in self.files.list_names(self.root):
            if name.startswith("v=") and self.files.exists(f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        entity, year, value = self.cols
        name = F.trim(F.col(entity))
        kept = rows.where(
            F.col(entity).isNotNull() & (name != "") & F.col(year).isNotNull() & F.col(value).isNotNull() & ~F.isnan(F.col(value))
        )
        batch = kept.groupBy(name.alias("entity"), F.col(year).cast("bigint").alias("year")).agg(
            F.sum(F.col(value).cast("double")).alias("value_sum"), F.count(F.lit(1)).alias("rows")
        )
        # Listed once: after many batches, looking through all versions takes longer than the merge.
        if self._published is None:
            self._published = set(self._versions())
        newest = max((v for v in self._published if v < batch_id), default=None)
        if newest is not None:
            base = spark.read.schema(SILVER_SCHEMA).parquet(f"{self.root}/v={newest:09d}")
            merged = (
                base.unionByName(batch)
                .groupBy("entity", "year")
                .agg(F.sum("value_sum").alias("value_sum"), F.sum("rows").alias("rows"))
            )
        else:
            merged = batch
        target = f"{self.root}/v={batch_id:09d}"
        merged.write.mode("overwrite").parquet(target)
        self._published.add(batch_id)
        if not spark.catalog.tableExists(self.table):
            spark.sql(
                f"CREATE TABLE {quote_ident(self.table)} (entity STRING, year BIGINT, value_sum DOUBLE, rows BIGINT) "
                f"USING parquet LOCATION '{target}'"
            )
        else:
            spark.sql(f"ALTER TABLE {quote_ident(self.table)} SET LOCATION '{target}'")
            spark.catalog.refreshTable(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        """The silver rows: entity, year, mean value and the number of rows behind it."""
        return spark.table(self.table).select(
            "entity", "year", (F.col("value_sum") / F.col("rows")).alias("value"), F.col("rows")
        )

    def latest_version(self) -> int | None:
        """The newest published version (the batch id that wrote it), or None before the first."""
        versions = self._versions()
        return versions[-1] if versions else None

    def changes(self, spark: SparkSession, before: int | None, after: int) -> DataFrame:
        """Entity-years whose mean differs between two versions, or that only the later one has.

        One shuffle join of the two versions on (entity, year); ``before=None`` compares with an
        empty table, so every key of ``after`` is new.
        """

        def version(v: int) -> DataFrame:
            df = spark.read.schema(SILVER_SCHEMA).parquet(f"{self.root}/v={v:09d}")
            return df.select("entity", "year", (F.col("value_sum") / F.col("rows")).alias("value"), "rows")

        new = version(after).withColumnsRenamed({"value": "new_value", "rows": "new_rows"})
        if before is None:
            return new.select("entity", "year", F.lit(None).cast("double").alias("old_value"), "new_value",
                              F.lit(None).cast("bigint").alias("old_rows"), "new_rows")
        old = version(before).withColumnsRenamed({"value": "old_value", "rows": "old_rows"})
        joined = old.join(new, ["entity", "year"], "full_outer")
        changed = ~F.col("old_value").eqNullSafe(F.col("new_value")) | ~F.col("old_rows").eqNullSafe(F.col("new_rows"))
        return joined.where(changed).select("entity", "year", "old_value", "new_value", "old_rows", "new_rows")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Ingest every landing directory into its bronze table.")
    parser.add_argument("--landing", required=True, help="landing root; each subdirectory is one source")
    parser.add_argument("--state", required=True, help="root for checkpoints and schema logs")
    parser.add_argument("--namespace-prefix", default="")
    parser.add_argument("--location-root", default=None, help="where namespaces store their tables")
    parser.add_argument("--max-files-per-trigger", type=int, default=MAX_FILES_PER_BATCH)
    args = parser.parse_args(argv)
    from driftwood.session import build_session

    spark = build_session("driftwood-bronze-job")
    runs = run_bronze_job(
        spark,
        args.landing,
        args.state,
        namespace_prefix=args.namespace_prefix,
        location_root=args.location_root,
        max_files_per_trigger=args.max_files_per_trigger,
        raise_on_failure=False,
    )
    for run in runs:
        print(json.dumps(asdict(run)))
    return 1 if any(r.error and r.format for r in runs) else 0


if __name__ == "__main__":
    raise SystemExit(main())
