"""File sources and sinks: landing-area listing, format detection, CSV and JSON in and out, raw documents.

All reads and writes go through Spark's own file sources, so paths may be any Hadoop-compatible URI
and the work is split over executors. Listings are metadata only, through the session's Hadoop
filesystem; the file content is never read for a listing.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.relational import fan_out

SUPPORTED_FORMATS = ("csv", "json")
ERROR_EMPTY = "empty directory"
ERROR_UNSUPPORTED = "no supported format"

# CSV options shared by every writer and reader here, so text survives a round trip exactly:
# doubled quotes inside quoted fields, records that span lines, and no trimming of padding.
# NULL is written as an unquoted empty field and an empty string as "" so the two stay distinct; on
# read a quoted empty field becomes a marker that is turned back into "" (see read_exported_csv).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
EMPTY_MARKER = "\u0000driftwood-empty"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def restore_empty(col: Column) -> Column:
    """Turn the quoted-empty marker back into an empty string."""
    return F.when(col == F.lit(EMPTY_MARKER), F.lit("")).otherwise(col)


class FormatDetectionError(ValueError):
    """A landing directory is empty or holds no file of a supported format."""


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a literal path is read as written."""
    out = []
    for ch in path:
        out.append("\\" + ch if ch in "[]{}*?\\" else ch)
    return "".join(out)


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def list_file_status(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification millis) of every visible file under ``path``, recursively.

    This is a metadata listing through the session's Hadoop filesystem, the same listing Spark's
    own file index performs; it includes zero-length files, which a file scan would skip. Names
    starting with ``_`` or ``.`` (and folders so named) are hidden, as for Spark's file sources.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out, stack = [], [root]
    while stack:
        for st in fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if _hidden(name):
                continue
            if st.isDirectory():
                stack.append(st.getPath())
            else:
                out.append((st.getPath().toUri().getPath(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The files under ``path`` (subdirectories included) as rows of path, length and modified time.

    ``path`` is the plain path as written (no scheme, no percent-encoding). ``glob`` filters by
    file name (``fnmatch`` rules, case-sensitive).
    """
    import fnmatch

    rows = [
        (p, n, m)
        for p, n, m in list_file_status(spark, path)
        if glob is None or fnmatch.fnmatchcase(p.rsplit("/", 1)[-1], glob)
    ]
    schema = "path string, length bigint, modified_ms bigint"
    df = spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)
    return df.select("path", "length", F.timestamp_millis("modified_ms").alias("modified"))


def format_of(path: Column) -> Column:
    """csv or json from a path's suffix (case-sensitive), NULL for anything else."""
    return F.when(path.endswith(".csv"), F.lit("csv")).when(path.endswith(".json"), F.lit("json"))


def detect_formats(files: DataFrame, dir_col: str = "landing_dir", path_col: str = "path") -> DataFrame:
    """Per directory: the format of the first supported path in path order, or why there is none.

    ``files`` holds one row per file with its directory; a directory whose only row has a NULL path
    stands for an empty directory.
    """
    fmt = format_of(F.col(path_col))
    agg = files.groupBy(dir_col).agg(
        F.min_by(fmt, F.when(fmt.isNotNull(), F.col(path_col))).alias("format"),
        F.count(F.col(path_col)).alias("_files"),
    )
    error = (
        F.when(F.col("format").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_files") == 0, F.lit(ERROR_EMPTY))
        .otherwise(F.lit(ERROR_UNSUPPORTED))
    )
    return agg.select(dir_col, "format", error.alias("error"))


def _supported_files(spark: SparkSession, path: str) -> list[str]:
    """Paths below ``path`` of the visible files, empty ones included, that have a supported format.

    Spark lists them and hands over all names at once, since a call for each file takes minutes in a large folder.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    found = reader.option("pathGlobFilter", "*.{csv,json}").load(escape_glob(path))
    jvm = spark.sparkContext._jvm
    names = jvm.org.apache.hadoop.util.StringUtils.join("\n", found._jdf.inputFiles())
    root = jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/") + "/"
    below = [unquote(name).split(root, 1)[-1] for name in names.split()]
    return [name for name in below if not any(map(_hidden, name.split("/")))]


def detect_format(spark: SparkSession, path: str) -> str:
    """The ingest format of one landing directory; raises :class:`FormatDetectionError` otherwise."""
    try:
        if supported := _supported_files(spark, path):
            return min(supported).rsplit(".", 1)[-1]
        files = list_files(spark, path).withColumn("landing_dir", F.lit(path))
        row = detect_formats(files).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FormatDetectionError(ERROR_EMPTY) from exc
        raise
    if row is None:
        raise FormatDetectionError(ERROR_EMPTY)
    if row["format"] is None:
        raise FormatDetectionError(row["error"])
    return row["format"]


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """A headed CSV with types inferred from the data; integers widen to bigint.

    Malformed input fails the read instead of being dropped.
    """
    df = (
        spark.read.options(**{k: v for k, v in CSV_READ_OPTIONS.items() if k != "emptyValue"})
        .option("inferSchema", "true" if infer else "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    casts = {f.name: F.col(f"`{f.name}`").cast("bigint") for f in df.schema.fields if f.dataType.typeName() in ("integer", "short", "byte")}
    return df.withColumns(casts) if casts else df


def export_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite ``path`` with headed CSV files, optionally spread over ``files`` partitions.

    A row whose only column is NULL would be a blank line, which readers skip; writing one fails instead.
    """
    if len(df.columns) == 1:
        only = F.col(f"`{df.columns[0]}`")
        failed = F.raise_error(F.lit("CSV can't hold a NULL in a table of one column")).cast(df.schema[0].dataType)
        df = df.select(F.coalesce(only, failed).alias(df.columns[0]))
    out = fan_out(df, files) if files else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by :func:`export_csv` back under a known schema."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    fixes = {f.name: restore_empty(F.col(f"`{f.name}`")) for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.withColumns(fixes) if fixes else df


def append_json(df: DataFrame, path: str) -> bool:
    """Append rows as JSON lines to ``path``; an empty frame writes nothing. Returns whether it wrote.

    The frame is persisted for the emptiness check and the write, so an expensive plan (a ranking
    behind a shuffle, say) runs once rather than twice.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kept.isEmpty():
            return False
        kept.write.mode("append").json(path)
        return True
    finally:
        kept.unpersist()


def read_raw_documents(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Each file under ``path`` as one row: its path and its whole text, byte for byte (UTF-8).

    Paths are as the scan gives them, without a leading ``file:``. The ``binaryFile`` scan skips
    zero-length files; those are added from the metadata listing as empty strings.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    plain = F.regexp_replace("path", r"^file:(//)?", "")
    contents = reader.load(path).where("length > 0").select(plain.alias("path"), F.decode("content", "UTF-8").alias("raw_response"))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri()
    store = "" if uri.getScheme() == "file" else f"{uri.getScheme()}://{uri.getAuthority() or ''}"
    empty = list_files(spark, path, glob).where("length = 0")
    return contents.union(empty.select(F.concat(F.lit(store), "path"), F.lit("")))
