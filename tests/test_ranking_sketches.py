"""Skew-safe ranking, global positions and the heavy-hitter sketch against brute force."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from driftwood.operators.ranking import top_k_per_group, with_global_position
from driftwood.operators.sketches import heavy_hitters, top_heavy_hitters
from driftwood.plans import approx
from driftwood.sources.tables import load


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", i % 97, i) for i in range(5000)] + [("cold", i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v bigint, id bigint")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 4).collect()
    by_group = collections.defaultdict(list)
    for r in got:
        by_group[r.g].append((r.rank, r.v, r.id))
    for g in ("hot", "cold"):
        expected = sorted([(v, i) for gg, v, i in rows if gg == g], key=lambda t: (-t[0], t[1]))[:4]
        assert [(v, i) for _, v, i in sorted(by_group[g])] == expected


def test_global_position_is_consecutive(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(1000)], "k bigint, i bigint").repartition(5)
    got = with_global_position(df, [F.col("k").asc(), F.col("i").asc()]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [(r.k, r.i) for r in got] == sorted((i % 13, i) for i in range(1000))


def test_heavy_hitters_never_undercount(spark):
    rows = [("a",)] * 400 + [("b",)] * 260 + [(f"u{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "key string").repartition(4)
    n, counters = len(rows), 20
    est = {r.key: r.estimated for r in heavy_hitters(df, ["key"], counters).collect()}
    truth = collections.Counter(r[0] for r in rows)
    for key, e in est.items():
        assert truth[key] <= e <= truth[key] + n / (counters + 1)
    top = {r.key for r in top_heavy_hitters(df, ["key"], 5).collect()}
    assert top == {"a", "b"}


def test_approx_top_titles_guarantees(spark, sf001):
    events = load(spark, sf001, "change_events")
    n = events.count()
    k = 20
    truth = collections.Counter((r.server_name, r.title) for r in events.select("server_name", "title").collect())
    got = approx.approx_top_titles(events, k).collect()
    assert len(got) <= k
    for r in got:
        t = truth[(r.server_name, r.title)]
        assert t <= r.estimated_events <= t + n / (10 * k)
        assert t >= n / (2 * k)
    returned = {(r.server_name, r.title) for r in got}
    assert all(key in returned for key, c in truth.items() if c > n / k)


def test_approx_distinct_editors_bounds(spark, sf001):
    events = load(spark, sf001, "change_events")
    exact = {
        r.server_name: r.c
        for r in events.where(F.col("user").isNotNull()).groupBy("server_name").agg(F.countDistinct("user").alias("c")).collect()
    }
    got = {r.server_name: r.editors for r in approx.approx_distinct_editors(events).collect()}
    for site, e in got.items():
        true = exact.get(site, 0)
        if true <= 100:
            assert e == true
        assert abs(e - true) <= 0.15 * max(true, 1)


def test_event_sample_matches_python_hash(spark, sf001):
    from driftwood.functions.hashing import fnv1a64_python
    from driftwood.plans.events import event_sample

    events = load(spark, sf001, "change_events")
    got = {r.meta_id for r in event_sample(events, 0.05).collect()}
    ids = {r[0] for r in events.select("meta.id").distinct().collect()}
    expected = {i for i in ids if fnv1a64_python(i) / 2**64 < 0.05}
    assert got == expected
    smaller = {r.meta_id for r in event_sample(events, 0.01).collect()}
    assert smaller <= got


def test_bot_classifier_auc(spark, sf001):
    from driftwood.plans.classify import bot_edit_classifier, holdout_auc

    scored = bot_edit_classifier(load(spark, sf001, "change_events"))
    assert holdout_auc(scored) >= 0.75
    scores = [r.bot_score for r in scored.select("bot_score").collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)


def test_odd_tables_run(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert approx.approx_distinct_editors_job(spark, odd).count() > 0


def test_top_k_per_group_salted_path(spark):
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        rows = [("hot", i % 31, i) for i in range(2000)] + [("cold", 1, 1)]
        df = spark.createDataFrame(rows, "g string, v bigint, id bigint")
        got = sorted((r.g, r.rank, r.v, r.id) for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect())
        hot = sorted([(v, i) for g, v, i in rows if g == "hot"], key=lambda t: (-t[0], t[1]))[:3]
        assert got == sorted([("cold", 1, 1, 1)] + [("hot", n + 1, v, i) for n, (v, i) in enumerate(hot)])
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
