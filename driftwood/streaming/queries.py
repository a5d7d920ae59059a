"""Structured Streaming queries over the change-event feed and captured feed lines.

Each query reads a table as a stream (the Parquet file source, so new files are picked up as they
land), keeps its state in a checkpoint and writes to a sink a restart can resume: append-only
results go to a Parquet file sink (exactly once through its commit log); running aggregates are
written in complete mode by ``foreachBatch``, replacing the result table each trigger.

State notes for large inputs: de-duplication by event id keeps one entry per distinct id for as
long as copies may arrive (no watermark can bound it when a copy may come days later); use the
RocksDB state store provider for such state. The watermarked window query bounds its state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from driftwood.session import new_run_dir

DEFAULT_EVENTS_PER_CAPTURE = 20


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream of rows; files that land later arrive as new micro-batches.

    A table of many files is a folder ``<name>.parquet``, which is watched itself. The file source can't
    watch a single file, so for a table of one file its folder is watched for that name.
    """
    folder, glob = tables_dir.rstrip("/"), f"{name}.parquet"
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{glob}")
    if table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(table):
        folder, glob = f"{folder}/{glob}", "*"
    schema = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_append(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", timeout: float | None = None) -> None:
    """Drain a stream into a file sink (exactly once) and stop."""
    query = (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _await(query, timeout)


def run_complete(stream: DataFrame, table_path: str, checkpoint: str, finish=None, timeout: float | None = None) -> None:
    """Drain a streaming aggregate in complete mode, replacing the result folder each trigger.

    ``finish`` may reshape each complete snapshot (for example keep a top k) before it is written.
    """

    def write(snapshot: DataFrame, batch_id: int) -> None:
        out = finish(snapshot) if finish is not None else snapshot
        out.write.mode("overwrite").parquet(f"{table_path}/v={batch_id:09d}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    _await(query, timeout)


def _await(query, timeout: float | None) -> None:
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError("stream did not drain in time")
    if query.exception() is not None:
        raise query.exception()


def latest_version(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest complete-mode snapshot that :func:`run_complete` finished writing."""
    from driftwood.streaming.schema_log import HadoopFiles

    files = HadoopFiles(spark)
    names = [n for n in files.list_names(table_path) if n.startswith("v=") and files.exists(f"{table_path}/{n}/_SUCCESS")]
    if not names:
        return spark.createDataFrame([], schema) if schema is not None else spark.createDataFrame([], "dummy string")
    return spark.read.parquet(f"{table_path}/{names[-1]}")


def _events_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, tables_dir, "change_events", max_files)


# --- running aggregates ------------------------------------------------------------------------


def streaming_event_activity(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of events by (server_name, bot), replays included."""
    root = root or new_run_dir(spark, "stream-activity")
    counts = _events_stream(spark, tables_dir, max_files).groupBy("server_name", "bot").agg(F.count(F.lit(1)).alias("count"))
    run_complete(counts, f"{root}/result", f"{root}/checkpoint")
    return latest_version(spark, f"{root}/result")


def _distinct_event_stream(spark, tables_dir, max_files, *cols) -> DataFrame:
    ev = _events_stream(spark, tables_dir, max_files).select(F.col("meta.id").alias("meta_id"), *cols)
    return ev.dropDuplicates(["meta_id"])


def streaming_minute_counts(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Distinct events per site and one-minute event-time window; late copies never double count."""
    root = root or new_run_dir(spark, "stream-minutes")
    ev = _distinct_event_stream(spark, tables_dir, max_files, "server_name", "timestamp")
    counts = (
        ev.withColumn("window_start", F.timestamp_seconds(F.floor(F.col("timestamp") / 60) * 60))
        .groupBy("server_name", "window_start")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    run_complete(counts, f"{root}/result", f"{root}/checkpoint")
    return latest_version(spark, f"{root}/result")


def streaming_running_top_titles(
    spark: SparkSession, tables_dir: str, k: int = 10, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The k pages with most distinct events, refreshed every trigger."""
    root = root or new_run_dir(spark, "stream-top-titles")
    ev = _distinct_event_stream(spark, tables_dir, max_files, "server_name", "title")
    counts = ev.groupBy("server_name", "title").agg(F.count(F.lit(1)).alias("events"))

    def top(snapshot: DataFrame) -> DataFrame:
        return snapshot.orderBy(F.col("events").desc(), F.col("server_name").asc(), F.col("title").asc()).limit(k)

    run_complete(counts, f"{root}/result", f"{root}/checkpoint", finish=top)
    return latest_version(spark, f"{root}/result")


# --- append-only streams -----------------------------------------------------------------------


def streaming_watermark_windows(
    spark: SparkSession, tables_dir: str, delay: str = "10 minutes", root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-site one-minute counts emitted once the event-time watermark passes the window.

    Events later than ``delay`` behind the newest event time seen are dropped, so state stays bounded;
    copies of an event inside the watermark are counted once.
    """
    root = root or new_run_dir(spark, "stream-watermark")
    ev = (
        _events_stream(spark, tables_dir, max_files)
        .select(F.col("meta.id").alias("meta_id"), "server_name", F.timestamp_seconds("timestamp").alias("event_time"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["meta_id"])
    )
    windows = ev.groupBy("server_name", F.window("event_time", "1 minute")).agg(F.count(F.lit(1)).alias("events"))
    out = windows.select("server_name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events")
    run_append(out, f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


def streaming_dedup_events(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each event id once, however far apart its copies arrive."""
    root = root or new_run_dir(spark, "stream-dedup")
    ev = _distinct_event_stream(spark, tables_dir, max_files, "id", "server_name", "timestamp", "title")
    run_append(ev, f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")


CAPTURE_OUTPUT = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)
# ``waiting`` is JSON text: the runs of line numbers that arrived, and the events that wait for lines before them.
CAPTURE_STATE = T.StructType([T.StructField("kept", T.LongType()), T.StructField("waiting", T.StringType())])


def merged_runs(runs: list[list[int]], numbers: Iterable[int]) -> list[list[int]]:
    """Runs ``[first, last]`` of whole numbers, in order, with more numbers added."""
    merged: list[list[int]] = []
    for first, last in sorted([*runs, *([n, n] for n in numbers)]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    return merged


def _first_events_per_capture(limit: int):
    def keep_first(key, chunks: Iterator, state):
        import pandas as pd

        kept, waiting = state.get if state.exists else (0, "[[], []]")
        runs, held = json.loads(waiting)
        events = {seq: payload for seq, payload in held}
        for chunk in chunks:
            if kept >= limit:
                continue
            new = chunk[chunk["seq"].notna()]
            for first, last in runs:
                new = new[~new["seq"].between(first, last)]
            runs = merged_runs(runs, new["seq"].astype("int64").tolist())
            found = new[new["payload"].notna()]
            events.update(zip(found["seq"].astype("int64").tolist(), found["payload"]))
            # Nothing behind the last event that there is room for can be landed any more.
            events = dict(sorted(events.items())[: limit - kept])
            if len(events) == limit - kept:
                end = max(events)
                runs = [[first, min(last, end)] for first, last in runs if first <= end]
        complete = runs[0][1] if runs and runs[0][0] == 0 else -1
        ready = [(seq, payload) for seq, payload in sorted(events.items()) if seq <= complete]
        kept += len(ready)
        left = [[], []] if kept >= limit else [runs, [x for x in sorted(events.items()) if x[0] > complete]]
        state.update((kept, json.dumps(left)))
        if ready:
            yield pd.DataFrame({"capture_id": key[0], "seq": [seq for seq, _ in ready], "payload": [text for _, text in ready]})

    return keep_first
