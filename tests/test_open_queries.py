"""Queries without a fixed expected output, checked against plain-Python versions of their rules."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest
from driftwood.streaming import queries as sq


def test_watermark_windows_emit_closed_windows(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "change_events.parquet")).select("meta", "server_name", "timestamp").collect()
    max_ts = max(r.timestamp for r in events)
    ids = collections.defaultdict(set)
    for r in events:
        start = r.timestamp // 60 * 60
        ids[(r.server_name, start)].add(r.meta.id)
    expected = {k: len(v) for k, v in ids.items() if k[1] + 60 <= max_ts - 600}
    got = {(r.server_name, int(r.window_start.timestamp())): r.events for r in sq.streaming_watermark_windows(spark, sf001).collect()}
    assert got == expected
