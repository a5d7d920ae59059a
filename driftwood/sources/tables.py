"""Named tables: loading the source tables, namespaces, overwrite and SQL over tables.

Source tables are Parquet, one ``<name>.parquet`` per table in a folder. Managed tables live in the
session catalog under ``<namespace>.<table>``; a namespace may be given an explicit location so
that everything a job writes stays under the shared scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a named table."""
    return spark.read.table(name)


def sql(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL over named tables with named parameters (``:name``, ``IDENTIFIER(:name)``)."""
    return spark.sql(text, args=args or None)


def quote_ident(name: str) -> str:
    """Back-quote each part of a dotted identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def quote_text(text: str) -> str:
    """A text as a SQL literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it is missing; a second call is a no-op."""
    loc = f" LOCATION {quote_text(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(name)}{loc}")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Create a table or replace its whole content. Errors propagate to the caller."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_evolving(df: DataFrame, name: str) -> None:
    """Append by column name, widening the table first; older rows read NULL in new columns.

    Columns are matched ignoring case. A stored column keeps its type (incoming values are cast to
    it) and is never dropped; columns the batch lacks are written as NULL.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format("parquet").saveAsTable(name)
        return
    spark.catalog.refreshTable(name)
    stored = spark.table(name).schema
    known = {f.name.lower() for f in stored.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in known]
    if new:
        ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quote_ident(name)} ADD COLUMNS ({ddl})")
        spark.catalog.refreshTable(name)
        stored = spark.table(name).schema
    have = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(f"`{have[f.name.lower()]}`") if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored.fields
        ]
    )
    aligned.write.insertInto(name)
