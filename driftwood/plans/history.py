"""The history of fetched metadata documents: which version of their main fields held from when to when.

Fetches are compared with the one before them inside stretches of a day first, then stretches with each other,
so a document that is fetched very often doesn't pass through one task row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwood.plans.responses import document_path, kept_documents, metadata_fields
from driftwood.sources.tables import load, overwrite_table

FIELDS = ("title", "unit", "timespan", "last_updated")


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring rows with equal ``fields`` as one: the first ``at``, ``fields`` and the sum of ``fetches``."""
    order = Window.partitionBy(*keys).orderBy("at")
    starts = F.lag("at").over(order).isNull() | ~F.lag("fields").over(order).eqNullSafe(F.col("fields"))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("at").alias("at"), F.min_by("fields", "at").alias("fields"), F.sum("fetches").alias("fetches")
    )


def version_history(responses: DataFrame) -> DataFrame:
    """One row per document and version of its title, unit, time span and update date.

    Failed fetches are ignored. Fields that return to earlier values start a new version. ``valid_to`` is when the next
    version was first fetched, NULL for the current one.
    """
    requests = responses.groupBy("response_id").agg(F.min_by(F.struct("url", "requested_at"), "requested_at").alias("r"))
    fetched = metadata_fields(kept_documents(responses)).join(requests, "response_id").select(
        document_path(F.col("r.url")).alias("document"),
        F.to_date("r.requested_at").alias("day"),
        F.struct("r.requested_at", "response_id").alias("at"),
        F.struct(*FIELDS).alias("fields"),
        F.lit(1).cast("bigint").alias("fetches"),
    )
    versions = _runs(_runs(fetched, "document", "day").drop("day", "run"), "document")
    following = F.lead("at.requested_at").over(Window.partitionBy("document").orderBy("at"))
    return versions.select(
        "document",
        F.col("run").alias("version"),
        F.col("at.requested_at").alias("valid_from"),
        following.alias("valid_to"),
        "fetches",
        "fields.*",
    )


def metadata_version_history_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the history to a named table (replacing it) and return the table."""
    from driftwood.session import new_run_dir, unique_name
    from driftwood.sources.tables import ensure_schema

    if table is None:
        namespace = unique_name("history")
        ensure_schema(spark, namespace, new_run_dir(spark, "history"))
        table = f"{namespace}.metadata_versions"
    overwrite_table(version_history(load(spark, tables_dir, "raw_responses")), table)
    return spark.read.table(table)
