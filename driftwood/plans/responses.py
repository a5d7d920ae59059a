"""Fetched metadata documents (``raw_responses``): keeping good documents, reading their fields,
and counting fetch outcomes.

One row is one HTTP request; a request recorded twice appears as identical rows with the same
``response_id``. A document is *kept* when the status is 2xx and the body is exactly one strict JSON
value (no byte-order mark, no trailing text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.json import is_strict_json_value, parse_fields
from driftwood.sources.tables import load, overwrite_table

OUTCOME_TIMEOUT = "timeout"
OUTCOME_HTTP_ERROR = "http_error"
OUTCOME_NOT_JSON = "not_json"
OUTCOME_OK = "ok"

# Fields read from a chart-metadata document.
METADATA_SCHEMA = T.StructType(
    [
        T.StructField(
            "chart",
            T.StructType([T.StructField("title", T.StringType()), T.StructField("selection", T.ArrayType(T.StringType()))]),
        ),
        T.StructField(
            "columns",
            T.StructType(
                [
                    T.StructField(
                        "emissions_total_per_capita",
                        T.StructType(
                            [
                                T.StructField("unit", T.StringType()),
                                T.StructField("timespan", T.StringType()),
                                T.StructField("lastUpdated", T.StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_responses")


def is_success(status: Column) -> Column:
    return status.isNotNull() & (status >= 200) & (status <= 299)


def kept_documents(responses: DataFrame) -> DataFrame:
    """One row per response_id whose fetch succeeded with a well-formed JSON body, body unchanged."""
    ok = responses.where(is_success(F.col("status")) & F.col("body").isNotNull() & is_strict_json_value(F.col("body")))
    return ok.groupBy("response_id").agg(F.first("body").alias("raw_response"))


def metadata_fields(documents: DataFrame) -> DataFrame:
    """Chart title, unit, time span, update date and selection size of each kept document.

    The document is parsed once, in its own projection, and the fields are read from that.
    """
    parsed = documents.withColumn("_doc", parse_fields(F.col("raw_response"), METADATA_SCHEMA))
    doc = F.col("_doc")
    col = doc.getField("columns").getField("emissions_total_per_capita")
    selection = doc.getField("chart").getField("selection")
    return parsed.select(
        "response_id",
        doc.getField("chart").getField("title").alias("title"),
        col.getField("unit").alias("unit"),
        col.getField("timespan").alias("timespan"),
        col.getField("lastUpdated").alias("last_updated"),
        F.when(selection.isNull(), F.lit(None).cast("bigint")).otherwise(F.size(selection).cast("bigint")).alias("selection_size"),
    )


def document_path(url: Column) -> Column:
    """The URL path without scheme, host, query string or fragment, lower-cased."""
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    return F.lower(path)


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Requests per document and outcome: timeout, http_error, not_json or ok."""
    per_request = responses.groupBy("response_id").agg(
        F.first("url").alias("url"), F.first("status").alias("status"), F.first("body").alias("body")
    )
    outcome = (
        F.when(F.col("status").isNull(), F.lit(OUTCOME_TIMEOUT))
        .when(~is_success(F.col("status")), F.lit(OUTCOME_HTTP_ERROR))
        .when(F.col("body").isNull() | ~is_strict_json_value(F.col("body")), F.lit(OUTCOME_NOT_JSON))
        .otherwise(F.lit(OUTCOME_OK))
    )
    return (
        per_request.select(document_path(F.col("url")).alias("document"), outcome.alias("outcome"))
        .groupBy("document", "outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# --- jobs --------------------------------------------------------------------------------------


def metadata_document_capture_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the kept documents to a named table (replacing it) and return the table."""
    from driftwood.session import new_run_dir, unique_name
    from driftwood.sources.tables import ensure_schema

    if table is None:
        namespace = unique_name("raw")
        ensure_schema(spark, namespace, new_run_dir(spark, "raw"))
        table = f"{namespace}.metadata_documents"
    overwrite_table(kept_documents(_responses(spark, tables_dir)), table)
    return spark.read.table(table)


def metadata_fields_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every kept metadata document (see :func:`metadata_fields`)."""
    return metadata_fields(kept_documents(_responses(spark, tables_dir)))


def response_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_outcomes(_responses(spark, tables_dir))
