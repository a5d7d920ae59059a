"""Replacing the rows of landed files that were overwritten after an ingest read them.

The file stream remembers each file it read with its modification time. A file that is newer now is read
again. Its rows lie in the partition of the batch that read it, so that partition is written anew beside the
table, with the new rows in place of the old ones, and the catalog is then pointed to it. That one step
switches all of a file's rows. Unchanged files aren't read again, and partitions without corrected files stay.

Every rewritten partition leaves a note in ``.corrected`` under the table's folder: where its data lies, and
which versions of which files it holds. A run that stops after the note but before the switch is completed by the next
one, and a table that the catalog lost finds its rewritten partitions again.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.lineage import SOURCE_FILENAME
from driftwood.sources.files import list_files
from driftwood.sources.tables import quote_ident, quote_text
from driftwood.streaming.schema_log import HadoopFiles

if TYPE_CHECKING:
    from driftwood.streaming.ingest import _BatchWriter

BATCH_COLUMN = "_ingest_batch"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _notes(spark: SparkSession, location: str) -> dict[str, dict]:
    """The note of each rewritten partition."""
    files = HadoopFiles(spark)
    names = [n for n in files.list_names(f"{location}/.corrected") if n.endswith(".json")]
    return {n.removesuffix(".json"): json.loads(files.read_text(f"{location}/.corrected/{n}")) for n in names}


def switch_partitions(spark: SparkSession, table: str, location: str) -> None:
    """Point the catalog to the rewritten partitions. Doing it again changes nothing."""
    for part, note in _notes(spark, location).items():
        partition = f"ALTER TABLE {quote_ident(table)} {{}} PARTITION ({quote_ident(BATCH_COLUMN)} = {quote_text(part)})"
        spark.sql(partition.format("ADD IF NOT EXISTS"))
        spark.sql(f"{partition.format('')} SET LOCATION {quote_text(note['location'])}")
    spark.catalog.refreshTable(table)


def changed_files(spark: SparkSession, source: str, checkpoint: str) -> DataFrame:
    """``path``, ``modified_ms`` and the ``batch_id`` that read it, for files modified after they were read."""
    entry = F.from_json("value", "path string, timestamp bigint, batchId bigint")
    plain = F.url_decode(F.replace(F.regexp_replace("e.path", SCHEME, ""), F.lit("+"), F.lit("%2B")))
    read = spark.read.text(f"{checkpoint}/sources/0").where("value LIKE '{%'").select(entry.alias("e"))
    read = read.groupBy(plain.alias("path")).agg(F.max("e.timestamp").alias("read_ms"), F.max("e.batchId").alias("batch_id"))
    found = list_files(spark, source).withColumn("modified_ms", F.unix_millis("modified"))
    return found.join(read, "path").where("modified_ms > read_ms").select("path", "modified_ms", "batch_id")


def replace_corrected_files(spark: SparkSession, source: str, writer: _BatchWriter) -> int:
    """Bring the table up to date with corrected files; returns how many were read again."""
    table = writer.cfg["table"]
    if not spark.catalog.tableExists(table):
        return 0
    location = writer.table_location(spark, table)
    notes = _notes(spark, location)
    switch_partitions(spark, table, location)
    batches: dict[int, dict[str, int]] = {}
    for row in changed_files(spark, source, writer.cfg["checkpoint"]).collect():
        done = notes.get(writer.partition(row.batch_id), {"files": {}})["files"]
        if row.modified_ms > done.get(row.path, -1):
            batches.setdefault(row.batch_id, {})[row.path] = row.modified_ms
    prefix = re.match(SCHEME, source)
    for batch_id, versions in batches.items():
        part = writer.partition(batch_id)
        raw, new, _ = writer.table_rows(spark, [(prefix[0] if prefix else "") + p for p in sorted(versions)])
        if new is not None:
            writer.widen_table(spark, table, new.schema)
        spark.catalog.refreshTable(table)
        rows = spark.table(table).where(F.col(BATCH_COLUMN) == part)
        old = spark.createDataFrame([(p,) for p in versions], f"{SOURCE_FILENAME} string")
        rows = rows.join(old, SOURCE_FILENAME, "left_anti")
        if new is not None:
            rows = rows.unionByName(writer.aligned(spark, table, new.withColumn(BATCH_COLUMN, F.lit(part))))
        target = f"{location}/.corrected/{part}-{uuid.uuid4().hex[:8]}"
        try:
            rows.drop(BATCH_COLUMN).write.parquet(target)
        finally:
            if raw is not None:
                raw.unpersist()
        held = notes.get(part, {"files": {}})["files"] | versions
        HadoopFiles(spark).write_text(f"{location}/.corrected/{part}.json", json.dumps({"location": target, "files": held}))
    if batches:
        switch_partitions(spark, table, location)
    return sum(map(len, batches.values()))
