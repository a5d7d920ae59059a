"""Incremental, exactly-once ingest of landed CSV and JSON-lines files into a bronze table.

How it works
------------
A Structured Streaming file source watches the landing folder. For JSON it streams the lines of newly
landed files; for CSV their names (``binaryFile`` with ``path`` selected) and the leading bytes that hold
the header. The checkpoint of that stream remembers which files were taken, so a rerun, a restart or a
new session reads only files it has not committed yet; ``maxFilesPerTrigger`` bounds each micro-batch
and the ``availableNow`` trigger drains the backlog and stops.

Each micro-batch (``foreachBatch``) becomes rows of the table:

* CSV: the header of every file is parsed from its leading bytes, then all files of the batch are
  read in one CSV scan as text under positional names, and each file's positions are mapped to
  column names by its own header. Values therefore bind by *name*, never by position, whatever
  order or extra columns a file has.
* JSON lines: every non-blank line is one record; the keys present are discovered with
  ``json_object_keys`` and the record is parsed twice, typed and as raw text, to spot misfits.

Column names are cleaned (``driftwood.functions.names``) and matched to the stored schema ignoring
case. New columns are added (``evolution="add_new_columns"``) with a hinted, inferred or text type;
a stored type never changes. A value that does not fit its column's type is kept, as written, in the
rescued-data column (a JSON object keyed by column name); an unparsable JSON line is kept under
``_corrupt_record``. Without a rescue column a misfit fails the batch, so nothing is lost silently.

Exactly once: every micro-batch overwrites only its own partition of the table
(``_ingest_batch = <ingest id>-<batch id>``) with dynamic partition overwrite, so a batch replayed
after a failure between write and commit replaces its earlier output instead of duplicating it.

State (checkpoint, schema versions, batch reports) lives in ``state_dir``, which must not be inside
the landing folder.
"""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import functools
import io
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.json import STRICT_OPTIONS, is_strict_json_object
from driftwood.functions.lineage import (
    INGESTION_TIMESTAMP,
    LOAD_DATE,
    SOURCE_FILENAME,
    decode_file_uri,
    ingestion_time,
    load_date,
)
from driftwood.functions.names import blank_to_positional, clean_names
from driftwood.sources.files import EMPTY_MARKER, detect_format, escape_glob
from driftwood.sources.tables import quote_ident, quote_text
from driftwood.streaming.corrections import BATCH_COLUMN, replace_corrected_files, switch_partitions
from driftwood.streaming.schema_log import Column, HadoopFiles, SchemaLog

DEFAULT_RESCUE_COLUMN = "_rescued_data"
# Bounds what one batch holds in memory; a larger backlog takes more batches.
MAX_FILES_PER_BATCH = 1000
CORRUPT_KEY = "_corrupt_record"

# Text patterns deciding whether a CSV value fits a type (and driving type inference).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
BOOLEAN_PATTERN = r"(?i)^(true|false)$"

# Headers are read from at least this many leading characters, up to the end of a line.
HEADER_PREFIX_CHARS = 1 << 20
# Where the rescue column keeps the cells of a CSV record that go beyond its file's header.
EXTRA_KEY = "_extra_cells"
# Estimated cost of opening one file when packing a batch's files into read tasks (Spark's default
# is 4 MB, which puts dozens of small landed files into one task).
OPEN_COST_BYTES = 256 * 1024
# Tasks that list a batch's files. Spark would start one for each file, and each reports to the driver.
LISTING_TASKS = 16

_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

CSV_INGEST_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    # A quoted empty field reads as the marker and an unquoted empty field as NULL, so empty strings
    # and NULLs stay distinct; the marker is turned back into "" right after the read.
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


class IngestTimeout(TimeoutError):
    """The ingest did not finish within its timeout; the stream was stopped."""


class InjectedFailure(RuntimeError):
    """Raised on purpose after a batch is written and before it commits (failure drills)."""


@dataclass
class BatchReport:
    batch_id: int
    files: int
    rows: int
    quarantined: int = 0
    schema_version: int = 0


@dataclass
class IngestResult:
    table: str
    format: str
    batches: list[BatchReport] = field(default_factory=list)

    @property
    def rows(self) -> int:
        return sum(b.rows + b.quarantined for b in self.batches)

    @property
    def files(self) -> int:
        return sum(b.files for b in self.batches)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """A Spark type from its simple string (``bigint``, ``double``, ...)."""
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    return T._parse_datatype_string(name)


def parse_hints(spark: SparkSession, hints: str | T.StructType | None) -> dict[str, str]:
    """``"id LONG, bot BOOLEAN"`` (DDL) -> {lower name: (name, simple type string)}."""
    if hints is None:
        return {}
    schema = hints if isinstance(hints, T.StructType) else spark.createDataFrame([], hints).schema
    return {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}


def _leading_lines(content: SparkColumn) -> SparkColumn:
    """The beginning of a file: a long prefix, extended to the end of its last line."""
    text = content.cast("string")
    end = F.locate("\n", text, HEADER_PREFIX_CHARS)
    return F.when(end > 0, F.substring(text, F.lit(1), end)).otherwise(text).cast("binary")


def _extra_cells(width: int) -> SparkColumn:
    """What a CSV record holds beyond the ``_cells`` of its file's header; NULL if nothing.

    Cells that other files of the batch have a column for were read by position. A record wider than all
    of them is kept whole.
    """
    unquoted = F.regexp_replace(F.regexp_replace("_record", r'"[^"]*"', "x"), r"[,\s]+$", "")
    wider = F.when(F.size(F.split(unquoted, ",")) > F.greatest(F.col("_cells"), F.lit(width)), F.col("_record"))
    others = F.slice(F.array(*[F.col(f"_p{i}") for i in range(width)]), F.col("_cells") + 1, F.lit(width))
    others = F.filter(others, lambda cell: cell.isNotNull() & (cell != EMPTY_MARKER))
    return F.coalesce(wider, F.when(F.size(others) > 0, F.array_join(others, ",")))


def _header_rows(batch) -> list:
    """mapInPandas body: the first CSV record of each file prefix, BOM removed."""
    import pandas as pd

    for pdf in batch:
        out_paths, out_headers = [], []
        for path, prefix in zip(pdf["path"], pdf["prefix"]):
            text = bytes(prefix or b"").decode("utf-8", errors="replace")
            if text.startswith("﻿"):
                text = text[1:]
            header: list[str] = []
            for record in csv.reader(io.StringIO(text, newline=""), quotechar='"', doublequote=True):
                if record:
                    header = record
                    break
            out_paths.append(path)
            out_headers.append(header)
        yield pd.DataFrame({"path": out_paths, "header": out_headers})


def _plain(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:").rstrip("/")


def _is_inside(child: str, parent: str) -> bool:
    c, p = _plain(child), _plain(parent)
    return c == p or c.startswith(p + "/")


class _BatchWriter:
    """The ``foreachBatch`` body: read a micro-batch's files, evolve the schema, publish idempotently."""

    def __init__(self, cfg: dict):
        self.cfg = cfg
        self.reports: list[BatchReport] = []
        self._selected: tuple[str, dict[str, SparkColumn], list[SparkColumn]] = ("", {}, [])

    # -- schema ---------------------------------------------------------------------------------

    def _resolve(self, spark, seen_raw: Sequence[str], infer: Callable[[list[str]], dict[str, str]]):
        """Bind cleaned names to stored columns; add new ones per the evolution mode.

        Returns (columns in order, mapping cleaned name -> column name, unknown cleaned names).
        """
        log: SchemaLog = self.cfg["schema_log"]
        hints: dict = self.cfg["hints"]
        latest = log.latest()
        columns = list(latest.columns) if latest else []
        if latest is None and self.cfg["evolution"] == "none" and hints:
            columns = [Column(name, typ, [name]) for name, typ in hints.values()]
            latest = log.append(columns, [c.name for c in columns])
        known = {c.name.lower(): c for c in columns}
        mapping, new_names, unknown = {}, [], []
        for name in seen_raw:
            col = known.get(name.lower())
            if col is not None:
                mapping[name] = col.name
                if name not in col.raw_names:
                    col.raw_names.append(name)
            elif self.cfg["evolution"] == "none" and latest is not None:
                unknown.append(name)
            else:
                canonical = hints.get(name.lower(), (name, None))[0]
                new_names.append(canonical)
                mapping[name] = canonical
                known[name.lower()] = Column(canonical, "string", [name])
        if new_names:
            need_infer = [n for n in new_names if n.lower() not in hints]
            inferred = infer(need_infer) if (self.cfg["infer_types"] and need_infer) else {}
            added = []
            for n in new_names:
                typ = hints[n.lower()][1] if n.lower() in hints else inferred.get(n, "string")
                col = known[n.lower()]
                col.type = typ
                columns.append(col)
                added.append(n)
            latest = log.append(columns, added)
        return columns, mapping, unknown, (latest.version if latest else 0)

    # -- CSV ------------------------------------------------------------------------------------

    def _csv_frame(self, spark, paths: list[str], header_rows=None):
        if header_rows is None:
            header_rows = csv_headers(spark, paths).collect()
        groups: dict[tuple, list[str]] = {}
        for row in header_rows:
            if row["header"]:
                groups.setdefault(tuple(row["header"]), []).append(row["path"])
        if not groups:
            return None, None, None, 0
        cleaned_by_header = {h: clean_names(blank_to_positional(list(h))) for h in groups}
        seen: list[str] = []
        for names in cleaned_by_header.values():
            for n in names:
                if n.lower() not in {s.lower() for s in seen}:
                    seen.append(n)

        # One scan over every file of the batch under positional names, wide enough for the widest
        # header; each file's header group then decides which position feeds which column.
        width = max(len(h) for h in groups)
        schema = T.StructType([T.StructField(name, T.StringType()) for name in [f"_p{i}" for i in range(width)] + ["_record"]])
        all_paths = [p for group_paths in groups.values() for p in group_paths]
        positional = (
            spark.read.options(**CSV_INGEST_OPTIONS)
            .option("columnNameOfCorruptRecord", "_record")
            .schema(schema)
            .csv([escape_glob(p) for p in all_paths])
            .withColumn("_path", F.col("_metadata.file_path"))
            .withColumn("_plain", decode_file_uri(F.col("_path")))
        )
        # The most frequent header is the default, so a batch of equal files needs no list of paths.
        by_size = sorted(range(len(groups)), key=lambda g: len(list(groups.values())[g]))
        group = F.lit(by_size[-1])
        for g in by_size[:-1]:
            own = [_plain(p) if p.startswith("file:") else p for p in list(groups.values())[g]]
            group = F.when(F.col("_plain").isin(own), g).otherwise(group)
        tagged = positional.withColumn("_g", group).withColumn("_cells", F.get(F.lit([len(h) for h in groups]), F.col("_g")))
        columns_out = []
        for name in seen:
            cases = None
            for g, header in enumerate(groups):
                lowered = [n.lower() for n in cleaned_by_header[header]]
                if name.lower() in lowered:
                    pos = lowered.index(name.lower())
                    cell = F.when(F.col(f"_p{pos}") == EMPTY_MARKER, F.lit("")).otherwise(F.col(f"_p{pos}"))
                    cases = (F.when(F.col("_g") == g, cell)) if cases is None else cases.when(F.col("_g") == g, cell)
            columns_out.append((cases if cases is not None else F.lit(None).cast("string")).alias(name))
        raw = tagged.select(*columns_out, "_path", _extra_cells(width).alias("_extra"))
        if self.cfg["infer_types"] or self.cfg["quarantine_table"]:
            raw = raw.persist(StorageLevel.MEMORY_AND_DISK)

        def infer(names: list[str]) -> dict[str, str]:
            present = {c.lower(): c for c in raw.columns}
            exprs = []
            for n in names:
                c = F.col(f"`{present[n.lower()]}`") if n.lower() in present else F.lit(None).cast("string")
                nonempty = c.isNotNull() & (c != "")
                exprs += [
                    F.count(F.when(nonempty, 1)).alias(f"n_{len(exprs)}"),
                    F.bool_and(F.when(nonempty, c.rlike(INTEGER_PATTERN))).alias(f"i_{len(exprs)}"),
                    F.bool_and(F.when(nonempty, c.rlike(DECIMAL_PATTERN))).alias(f"d_{len(exprs)}"),
                    F.bool_and(F.when(nonempty, c.rlike(BOOLEAN_PATTERN))).alias(f"b_{len(exprs)}"),
                ]
            stats = list(raw.agg(*exprs).first())
            out = {}
            for j, n in enumerate(names):
                cnt, is_int, is_dec, is_bool = stats[4 * j : 4 * j + 4]
                if not cnt:
                    out[n] = "string"
                elif is_int:
                    out[n] = "bigint"
                elif is_dec:
                    out[n] = "double"
                elif is_bool:
                    out[n] = "boolean"
                else:
                    out[n] = "string"
            return out

        columns, mapping, unknown, version = self._resolve(spark, seen, infer)
        return raw, (columns, mapping, unknown), "csv", version

    @staticmethod
    def _csv_typed(raw: SparkColumn, typ: str):
        """(typed value, misfit flag) for a CSV text value and a target type."""
        nonempty = raw.isNotNull() & (raw != "")
        if typ == "string":
            return raw, F.lit(False)
        if typ == "bigint":
            value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
        elif typ == "double":
            value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
        elif typ == "boolean":
            value = F.when(raw.rlike(BOOLEAN_PATTERN), F.lower(raw) == F.lit("true"))
        else:
            value = F.when(nonempty, raw.try_cast(typ))
        return value, nonempty & value.isNull()

    # -- JSON -----------------------------------------------------------------------------------

    @functools.cached_property
    def _line_columns(self) -> tuple[SparkColumn, SparkColumn, SparkColumn]:
        """Whether a line isn't blank, whether it is a record, and the record's keys."""
        keys = F.explode(F.when(F.col("_valid"), F.json_object_keys("_line")))
        return F.regexp_replace("value", r"^\s+|\s+$", "") != "", is_strict_json_object(F.col("value")).alias("_valid"), keys.alias("k")

    def _json_frame(self, spark, text: DataFrame):
        line, valid, key = self._line_columns
        lines = text.where(line).select(F.col("value").alias("_line"), "_path", valid).persist(StorageLevel.MEMORY_AND_DISK)
        keys = lines.select(key).agg(F.collect_set("k")).first()[0]
        if not keys and text.isEmpty():
            lines.unpersist()
            return None, None, None, 0
        keys = sorted(keys, key=lambda k: (k.lower(), k))

        def infer(names: list[str]) -> dict[str, str]:
            plain = [n for n in names if not set(n) & set("'\\")]  # others can't stand in a path
            values = lines.where("_valid").select(F.try_parse_json("_line").alias("v"))
            found = values.agg(F.lit(0), *[F.schema_of_variant_agg(F.try_variant_get("v", f"$['{n}']", "variant")) for n in plain]).first()
            out = dict.fromkeys(names, "string")
            for n, kind in zip(plain, found[1:]):
                if kind in ("BIGINT", "BOOLEAN"):
                    out[n] = kind.lower()
                elif kind == "DOUBLE" or re.fullmatch(r"DECIMAL\(\d+,[1-9]\d*\)", kind or ""):
                    out[n] = "double"
            return out

        columns, mapping, unknown, version = self._resolve(spark, keys, infer)
        return lines, (columns, mapping, unknown), "json", version

    # -- assembling a batch ---------------------------------------------------------------------

    def _typed_csv(self, raw: DataFrame, columns, mapping, unknown):
        rescue = self.cfg["rescued_column"]
        present = {c.lower(): c for c in raw.columns if c not in ("_path", "_extra")}
        out, entries = [], []
        for col in columns:
            src = next((present[r.lower()] for r in [col.name, *col.raw_names] if r.lower() in present), None)
            raw_col = F.col(f"`{src}`") if src else F.lit(None).cast("string")
            value, misfit = self._csv_typed(raw_col, col.type)
            if col.type != "string":
                if rescue:
                    entries += [F.lit(col.name), F.when(misfit, raw_col)]
                else:
                    value = F.when(misfit, F.raise_error(F.lit(f"value does not fit column {col.name} ({col.type})"))).otherwise(value)
            out.append(value.cast(col.type).alias(col.name))
        for name in unknown:
            if rescue and name.lower() in present:
                entries += [F.lit(name), F.col(f"`{present[name.lower()]}`")]
        if rescue:
            entries += [F.lit(EXTRA_KEY), F.col("_extra")]
        else:
            extra = F.raise_error(F.lit("a record has more cells than its file's header"))
            out[0] = F.when(F.col("_extra").isNotNull(), extra.cast(columns[0].type)).otherwise(out[0]).alias(columns[0].name)
        return out, entries

    @staticmethod
    def _json_keys(columns, mapping, unknown) -> dict[str, tuple[int, str | None]]:
        """Each key to read, with its type (None if unknown) and the number of earlier keys that differ in case only."""
        types = {c.name: c.type for c in columns}
        keys = types | {key: types[name] for key, name in sorted(mapping.items()) if key != name} | dict.fromkeys(unknown)
        seen = Counter()
        placed = {}
        for key, kind in keys.items():
            placed[key] = seen[key.lower()], kind
            seen[key.lower()] += 1
        return placed

    def _line_parses(self, columns, mapping, unknown) -> dict[str, SparkColumn]:
        """Each JSON line parsed twice, typed and as raw text, in its own projection.

        Later expressions refer to these columns many times; keeping the parses in a projection of
        their own (Catalyst does not inline an expensive expression referenced more than once)
        means each line is parsed twice in all, not twice per column. Keys that differ in case only
        would be ambiguous in one struct, so each further spelling is parsed into structs of its own.
        """
        keys, parses = self._json_keys(columns, mapping, unknown), {}
        for at in sorted({at for at, _ in keys.values()}):
            own = {key: kind for key, (place, kind) in keys.items() if place == at}
            typed = T.StructType([T.StructField(key, spark_type(kind)) for key, kind in own.items() if kind])
            raw = T.StructType([T.StructField(key, T.StringType()) for key in own])
            if typed:
                parses[f"_typed{at}"] = F.from_json("_line", typed, {"allowNonNumericNumbers": "false"})
            parses[f"_raw{at}"] = F.from_json("_line", raw, STRICT_OPTIONS)
        return parses

    def _typed_json(self, columns, mapping, unknown):
        rescue = self.cfg["rescued_column"]
        valid = F.col("_valid")
        keys = self._json_keys(columns, mapping, unknown)

        # The parses are added as columns first (see _line_parses), so each runs once per line.
        def raw(key: str) -> SparkColumn:
            return F.col(f"_raw{keys[key][0]}").getField(key)

        def fitting(key: str) -> SparkColumn:
            at, kind = keys[key]
            return raw(key) if kind == "string" else F.col(f"_typed{at}").getField(key)

        out, entries = [], []
        for c in columns:
            raw_v, value = raw(c.name), fitting(c.name)
            misfit = raw_v.isNotNull() & value.isNull()
            for key in sorted(k for k, name in mapping.items() if name == c.name and k != name):
                fills = raw_v.isNull() & value.isNull() & fitting(key).isNotNull() & F.lit(self.cfg["evolution"] != "none")
                entries += [F.lit(key), F.when(valid & ~fills, raw(key))] if rescue else []
                value = F.when(fills, fitting(key)).otherwise(value)
            if c.type != "string":
                if rescue:
                    entries += [F.lit(c.name), F.when(valid & misfit, raw_v)]
                else:
                    value = F.when(valid & misfit, F.raise_error(F.lit(f"value does not fit column {c.name} ({c.type})"))).otherwise(value)
            out.append(F.when(valid, value).cast(c.type).alias(c.name))
        if rescue:
            for u in unknown:
                entries += [F.lit(u), F.when(valid, raw(u))]
            entries += [F.lit(CORRUPT_KEY), F.when(~valid, F.col("_line"))]
        return out, entries

    @staticmethod
    def _rescue_expr(entries: list) -> SparkColumn:
        if not entries:
            return F.lit(None).cast("string")
        m = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
        return F.when(F.size(m) > 0, F.to_json(m))

    # -- table ----------------------------------------------------------------------------------

    def table_location(self, spark, name: str) -> str:
        """Where a table's files live: given, remembered in the state folder, or under its namespace.

        Tables are created as external tables at this location, so losing the catalog entry never
        loses data, and a later run re-registers the table and its published batches from here.
        """
        files: HadoopFiles = self.cfg["files"]
        record = f"{self.cfg['state_dir']}/_tables/{name}.location"
        loc = self.cfg.get("table_locations", {}).get(name)
        if loc is None and files.exists(record):
            loc = files.read_text(record).strip()
        if loc is None:
            namespace, _, table = name.rpartition(".")
            rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {quote_ident(namespace or spark.catalog.currentDatabase())}").collect()
            base = next((r[1] for r in rows if str(r[0]).lower() == "location"), None)
            if base is None:
                raise ValueError(f"cannot place table {name}: its namespace has no location")
            loc = f"{base.rstrip('/')}/{table}"
        files.mkdirs(f"{self.cfg['state_dir']}/_tables")
        files.write_text(record, loc)
        return loc

    def widen_table(self, spark, name: str, schema: T.StructType):
        cols = [f for f in schema.fields if f.name != BATCH_COLUMN]
        if not spark.catalog.tableExists(name):
            ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in cols)
            loc = self.table_location(spark, name)
            self.cfg["files"].mkdirs(loc)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({ddl}, {quote_ident(BATCH_COLUMN)} STRING) "
                f"USING parquet PARTITIONED BY ({quote_ident(BATCH_COLUMN)}) LOCATION {quote_text(loc)}"
            )
            # Batches published before the catalog lost the table come back as partitions.
            spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")
            switch_partitions(spark, name, loc)
            spark.catalog.refreshTable(name)
            return
        existing = {c.lower() for c in spark.table(name).columns}
        missing = [f for f in cols if f.name.lower() not in existing]
        if missing:
            ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in missing)
            spark.sql(f"ALTER TABLE {quote_ident(name)} ADD COLUMNS ({ddl})")
            spark.catalog.refreshTable(name)

    @staticmethod
    def aligned(spark, name: str, df: DataFrame) -> DataFrame:
        target = spark.table(name).schema
        have = {c.lower(): c for c in df.columns}
        quoted = {c: "`{}`".format(c.replace("`", "``")) for c in [*df.columns, *target.names]}
        found = [quoted[have[f.name.lower()]] if f.name.lower() in have else "NULL" for f in target.fields]
        return df.selectExpr(*[f"CAST({x} AS {f.dataType.simpleString()}) AS {quoted[f.name]}" for x, f in zip(found, target.fields)])

    def _publish(self, spark, name: str, df: DataFrame, part: str) -> int:
        """Replace exactly this batch's partition (a static partition overwrite); returns the rows written."""
        self.widen_table(spark, name, df.schema)
        written = Observation()
        aligned = self.aligned(spark, name, df).drop(BATCH_COLUMN).observe(written, F.count(F.lit(1)).alias("rows"))
        view = f"_driftwood_batch_{uuid.uuid4().hex[:12]}"
        aligned.createOrReplaceTempView(view)
        try:
            spark.sql(
                f"INSERT OVERWRITE TABLE {quote_ident(name)} PARTITION ({quote_ident(BATCH_COLUMN)} = '{part}') "
                f"SELECT * FROM {view}"
            )
        finally:
            spark.catalog.dropTempView(view)
        return written.get["rows"]

    def partition(self, batch_id: int) -> str:
        """The value of the batch column for the rows of one batch."""
        return f"{self.cfg['ingest_id']}-{batch_id:09d}"

    def _table_columns(self, raw: DataFrame, columns, mapping, unknown) -> list[SparkColumn]:
        """The columns of the table, and ``_path``, from the text of a batch."""
        cfg = self.cfg
        if cfg["format"] == "csv":
            data_cols, entries = self._typed_csv(raw, columns, mapping, unknown)
        else:
            data_cols, entries = self._typed_json(columns, mapping, unknown)
        select = list(data_cols)
        if cfg["rescued_column"]:
            select.append(self._rescue_expr(entries).alias(cfg["rescued_column"]))
        if cfg["lineage"]:
            select += [
                decode_file_uri(F.col("_path")).alias(SOURCE_FILENAME),
                ingestion_time(cfg["clock"]).alias(INGESTION_TIMESTAMP),
                load_date(cfg["clock"]).alias(LOAD_DATE),
            ]
        return [*select, F.col("_path")]

    def table_rows(self, spark, paths: list[str], header_rows=None, text=None) -> tuple[DataFrame | None, DataFrame | None, int]:
        """What the files add to the table, after the frame it comes from, and the schema version used.

        ``header_rows`` of CSV files, or the ``text`` of JSON files as rows of ``value`` and ``_path``, are read
        from ``paths`` if not given. Both frames are None if the files hold no records.
        """
        cfg = self.cfg
        if cfg["format"] == "csv":
            raw, resolved, _, version = self._csv_frame(spark, paths, header_rows)
        else:
            if text is None:
                text = spark.read.text([escape_glob(p) for p in paths]).select("value", F.col("_metadata.file_path").alias("_path"))
            raw, resolved, _, version = self._json_frame(spark, text)
        if raw is None:
            return None, None, version
        columns, mapping, unknown = resolved
        # Most batches have the columns of the one before. Building the expressions takes longer than reading a small file.
        layout = repr((columns, mapping, unknown, raw.columns))
        if self._selected[0] != layout:
            parses = {} if cfg["format"] == "csv" else self._line_parses(columns, mapping, unknown)
            self._selected = layout, parses, self._table_columns(raw, columns, mapping, unknown)
        _, parses, selected = self._selected
        out = (raw.withColumns(parses) if parses else raw).select(*selected)
        if cfg["transform"] is not None:
            out = cfg["transform"](out)
        return raw, out.drop("_path"), version

    # -- one micro-batch ------------------------------------------------------------------------

    def _batch_files(self, spark, batch_id: int, observed: int) -> int:
        """Files the stream assigned to this batch (empty files included), from the source log."""
        base = f"{self.cfg['checkpoint']}/sources/0"
        try:
            if self.cfg["files"].exists(f"{base}/{batch_id}"):
                entries = self.cfg["files"].read_text(f"{base}/{batch_id}").splitlines()[1:]
                return max(len(entries), observed)
            # Every few batches Spark writes a log of all files so far, which is long after many batches.
            log = spark.read.text(f"{base}/{batch_id}.compact").where("value LIKE '{%'")
            return max(log.where(F.get_json_object("value", "$.batchId") == str(batch_id)).count(), observed)
        except Exception:
            return observed

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        cfg = self.cfg
        spark = batch_df.sparkSession
        # Landed files are often small; charging each a smaller open cost lets one batch's files be
        # read by many tasks instead of a few. This is the stream's own session, not the caller's.
        spark.conf.set("spark.sql.files.openCostInBytes", str(OPEN_COST_BYTES))
        files: HadoopFiles = cfg["files"]
        report_path = f"{cfg['state_dir']}/_batches/{batch_id:09d}.json"
        if files.exists(report_path):
            report = BatchReport(**json.loads(files.read_text(report_path)))
            self.reports.append(report)
            return
        header_rows, paths, text = None, [], None
        if cfg["format"] == "csv":
            # The stream already carries each file's leading bytes: headers come from this batch's scan.
            header_rows = batch_df.mapInPandas(_header_rows, "path string, header array<string>").collect()
            paths = sorted({r["path"] for r in header_rows})
        else:
            text = batch_df
        part = self.partition(batch_id)
        rows = quarantined = 0
        version = 0
        if paths or text is not None:
            raw, out, version = self.table_rows(spark, paths, header_rows, text)
            if raw is not None:
                out = out.withColumn(BATCH_COLUMN, F.lit(part))
                quarantine = cfg["quarantine_table"]
                if quarantine and cfg["rescued_column"]:
                    flagged = F.col(cfg["rescued_column"]).isNotNull()
                    rows = self._publish(spark, cfg["table"], out.where(~flagged), part)
                    quarantined = self._publish(spark, quarantine, out.where(flagged), part)
                else:
                    rows = self._publish(spark, cfg["table"], out, part)
                raw.unpersist()
                if cfg.get("on_batch") is not None:
                    published = spark.table(cfg["table"]).where(F.col(BATCH_COLUMN) == F.lit(part)).drop(BATCH_COLUMN)
                    cfg["on_batch"](published, batch_id)
        report = BatchReport(batch_id, self._batch_files(spark, batch_id, len(paths)), rows, quarantined, version)
        self.reports.append(report)
        fail_at = cfg.get("fail_after_write")
        marker = f"{cfg['state_dir']}/_drills/failed-{batch_id}"
        if fail_at is not None and batch_id == fail_at and not files.exists(marker):
            files.mkdirs(f"{cfg['state_dir']}/_drills")
            files.write_text(marker, "1")
            raise InjectedFailure(f"failure drill after writing batch {batch_id}")
        files.mkdirs(f"{cfg['state_dir']}/_batches")
        files.write_text(report_path, json.dumps(report.__dict__))


@contextlib.contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Has files listed in ``LISTING_TASKS`` tasks. Ingests that run at the same time need it around all of them."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    state_dir: str,
    format: str | None = None,
    glob: str | None = None,
    infer_types: bool = False,
    hints: str | T.StructType | None = None,
    evolution: str = "add_new_columns",
    rescued_column: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: str = "available_now",
    processing_interval: str = "1 second",
    timeout: float | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    clock: dt.datetime | None = None,
    lineage: bool = True,
    quarantine_table: str | None = None,
    table_location: str | None = None,
    fail_after_write: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    corrections: bool = False,
) -> IngestResult:
    """Ingest the files landed under ``source`` that this ``state_dir`` has not committed yet.

    ``format`` is ``"csv"`` or ``"json"``, or detected from the first supported file name in path
    order. Only files of that format are read (``glob`` overrides the file-name filter). With
    ``trigger="available_now"`` the backlog is drained in batches of at most
    ``max_files_per_trigger`` files (1,000 unless given) and the call returns; with
    ``"processing_time"`` the stream keeps polling until ``timeout`` seconds pass. An ``available_now`` run that exceeds ``timeout`` is
    stopped and raises :class:`IngestTimeout`. ``transform`` maps each batch frame on its way to the
    table. ``on_batch(rows, batch_id)`` runs after a batch is published, with that batch's rows as
    stored, to feed downstream tables; it must itself be idempotent per batch id.
    ``fail_after_write`` makes that batch fail once after its rows are written, to drill recovery.
    With ``corrections`` files that were overwritten since they were read are read again, and their new
    rows take the place of the old ones (see :mod:`driftwood.streaming.corrections`).
    """
    if corrections and (quarantine_table or not lineage or trigger != "available_now"):
        raise ValueError("corrections need lineage columns, a single table and an available_now trigger")
    if evolution not in ("add_new_columns", "none"):
        raise ValueError(f"unknown evolution mode {evolution!r}")
    if _is_inside(state_dir, source):
        raise ValueError("state_dir must not be inside the landing directory")
    fmt = format or detect_format(spark, source)
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    files = HadoopFiles(spark)
    files.mkdirs(state_dir)
    id_path = f"{state_dir.rstrip('/')}/_ingest_id"
    if files.exists(id_path):
        ingest_id = files.read_text(id_path).strip()
    else:
        ingest_id = uuid.uuid4().hex[:12]
        files.write_text(id_path, ingest_id)
    checkpoint = f"{state_dir.rstrip('/')}/_checkpoint"
    locations = {}
    if table_location:
        locations[table] = table_location
    cfg = {
        "format": fmt,
        "table": table,
        "quarantine_table": quarantine_table,
        "state_dir": state_dir.rstrip("/"),
        "checkpoint": checkpoint,
        "ingest_id": ingest_id,
        "schema_log": SchemaLog(spark, state_dir),
        "files": files,
        "hints": parse_hints(spark, hints),
        "infer_types": infer_types,
        "evolution": evolution,
        "rescued_column": rescued_column,
        "transform": transform,
        "clock": clock,
        "lineage": lineage,
        "table_locations": locations,
        "fail_after_write": fail_after_write,
        "on_batch": on_batch,
    }
    writer_fn = _BatchWriter(cfg)
    reader = (
        (spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA) if fmt == "csv" else spark.readStream.format("text"))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob or f"*.{fmt}")
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_BATCH)
    )
    files_stream = reader.load(source)
    if fmt == "csv":
        landed = files_stream.select("path", _leading_lines(F.col("content")).alias("prefix"))
    else:
        landed = files_stream.select("value", F.col("_metadata.file_path").alias("_path"))
    writer = landed.writeStream.foreachBatch(writer_fn).option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "processing_time":
        writer = writer.trigger(processingTime=processing_interval)
    else:
        raise ValueError(f"unknown trigger {trigger!r}")
    with few_listing_tasks(spark):
        query = writer.start()
        if timeout is None:
            query.awaitTermination()
        else:
            finished = query.awaitTermination(timeout)
            if not finished:
                query.stop()
                if trigger == "available_now":
                    raise IngestTimeout(f"ingest of {source} did not finish within {timeout} s")
        if query.exception() is not None:
            raise query.exception()
        if corrections:
            replace_corrected_files(spark, source, writer_fn)
    return IngestResult(table, fmt, writer_fn.reports)


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The bronze table without its internal batch column.

    The table is refreshed first: the stream widens it from its own session, and another session's
    cached metadata would still show the older schema.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(BATCH_COLUMN)


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, header) for CSV files: the first record of each file, read from a short prefix."""
    prefixes = (
        spark.read.format("binaryFile")
        .load([escape_glob(p) for p in paths])
        .select("path", _leading_lines(F.col("content")).alias("prefix"))
    )
    return prefixes.mapInPandas(_header_rows, "path string, header array<string>")
