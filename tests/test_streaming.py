"""Streaming queries reach the same result as the batch computation over the whole table."""

from __future__ import annotations

import collections
import os
import shutil

import pytest
from pyspark.sql import functions as F

from driftwood.plans import events as ev
from driftwood.sources.tables import load
from driftwood.streaming import queries as sq


def rows(df, *cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_dir(sf001, tmp_path_factory):
    """The change-event and feed-line tables cut into several files, so streams see many batches."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("change_events", "feed_lines"):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        tmp = os.path.join(out, f"_{name}")
        order = ["capture_id", "seq"] if name == "feed_lines" else ["timestamp"]
        df.repartitionByRange(4, *order).sortWithinPartitions(*order).write.parquet(tmp)
        for i, part in enumerate(sorted(p for p in os.listdir(tmp) if p.endswith(".parquet"))):
            os.makedirs(os.path.join(out, f"d{i}"), exist_ok=True)
            target = os.path.join(out, f"d{i}", f"{name}.parquet")
            shutil.copy(os.path.join(tmp, part), target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return out


def test_event_activity_stream_equals_batch(spark, sf001):
    got = sq.streaming_event_activity(spark, sf001)
    assert rows(got, "server_name", "bot", "count") == rows(ev.event_activity_job(spark, sf001), "server_name", "bot", "count")


def test_minute_counts_equal_batch(spark, sf001):
    got = sq.streaming_minute_counts(spark, sf001)
    batch = (
        ev.distinct_events(load(spark, sf001, "change_events"), "server_name", "timestamp")
        .groupBy("server_name", ev.utc_floor("timestamp", 60).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    assert rows(got, "server_name", "window_start", "events") == rows(batch, "server_name", "window_start", "events")


def test_dedup_stream_keeps_each_event_once(spark, sf001):
    got = sq.streaming_dedup_events(spark, sf001)
    assert got.count() == got.select("meta_id").distinct().count()
    batch = ev.distinct_events(load(spark, sf001, "change_events"), "id", "server_name", "timestamp", "title")
    assert rows(got, "meta_id", "id", "server_name", "timestamp", "title") == rows(batch, "meta_id", "id", "server_name", "timestamp", "title")


def test_running_top_titles_equals_batch(spark, sf001):
    got = sq.streaming_running_top_titles(spark, sf001)
    assert rows(got, "server_name", "title", "events") == rows(ev.top_titles_job(spark, sf001), "server_name", "title", "events")


def test_merged_runs():
    assert sq.merged_runs([], []) == []
    assert sq.merged_runs([[0, 2], [5, 6]], [9, 4, 3, 11, 9]) == [[0, 6], [9, 9], [11, 11]]


def test_event_activity_stream_over_many_files(spark, split_dir, tmp_dir):
    got = sq.streaming_event_activity(spark, split_dir, root=f"{tmp_dir}/act", max_files=1)
    whole = spark.read.parquet(*[os.path.join(split_dir, f"d{i}", "change_events.parquet") for i in range(4)])
    assert rows(got, "server_name", "bot", "count") == rows(ev.event_activity(whole), "server_name", "bot", "count")


def test_streams_read_tables_of_many_files(spark, sf0001, tmp_dir):
    events = spark.read.parquet(f"{sf0001}/change_events.parquet")
    events.repartition(4).write.parquet(f"{tmp_dir}/change_events.parquet")
    query = sq.stream_table(spark, tmp_dir, "change_events").writeStream.format("memory").queryName("many_files")
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark.table("many_files").count() == events.count()
