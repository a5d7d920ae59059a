"""Sessions, daily counts and document versions on small made-up rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os

import pytest

from driftwood.plans import daily, history, sessions
from driftwood.plans.responses import kept_documents, metadata_fields
from tests.compare import assert_same_rows, duck, spark_rows

DAY = 86_400
EVENT = "meta struct<id:string>, server_name string, user string, type string, bot boolean, title string, timestamp bigint, captured_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(sessions.edit_sessions_job, sessions.EDIT_SESSIONS_SQL), (daily.daily_activity_refresh_job, daily.DAILY_ACTIVITY_REFRESH_SQL)],
)
def test_job_matches_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck(tables, sql))


def edit(number: int, at: int, title: str = "A", user: str = "u", kind: str = "edit", bot: bool = False, captured: int | None = None):
    when = dt.datetime.fromtimestamp(at if captured is None else captured, dt.timezone.utc)
    return ((str(number),), "s", user, kind, bot, title, at, when)


def test_sessions_across_midnight(spark):
    times = [*range(DAY - 7200, 3 * DAY, 3600), 3 * DAY + 3600 * 5, 3 * DAY + 3600 * 6 + 1]
    rows = [edit(i, t, "AB"[i % 2]) for i, t in enumerate(times)]
    rows += [rows[0], edit(900, DAY, kind="log"), edit(901, DAY, bot=True), edit(902, DAY, user="v"), edit(903, DAY, user="v")]
    found = sessions.edit_sessions(spark.createDataFrame(rows, EVENT)).collect()
    got = sorted((r.user, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.edits, r.pages) for r in found)
    assert got == [
        ("u", DAY - 7200, 3 * DAY - 3600, len(times) - 2, 2), ("u", times[-2], times[-2], 1, 1), ("u", times[-1], times[-1], 1, 1),
        ("v", DAY, DAY, 2, 1),
    ]


def test_daily_counts_of_late_and_repeated_events(spark, tmp_dir):
    rows = [edit(1, 0), edit(2, 5), edit(3, DAY), edit(4, 9, captured=DAY + 5), edit(5, 9, captured=3 * DAY), edit(1, 0, captured=2 * DAY)]
    frame = spark.createDataFrame(rows, EVENT).withColumn("server_name", daily.F.lit("s"))
    first, second = frame.where("meta.id != '1' OR captured_at < '1970-01-02'"), frame.where("meta.id = '1' AND captured_at > '1970-01-02'")
    days = [dt.date(1970, 1, 1) + dt.timedelta(i) for i in range(4)]

    def counts() -> list:
        return sorted((str(r.event_day)[-2:], str(r.run_day)[-2:], r.added_events, r.total_events) for r in daily.published_counts(spark, tmp_dir).collect())

    for day in (days[0], days[1], days[1]):  # the second run is repeated
        daily.refresh_daily_counts(daily.captured_events(first), day, tmp_dir)
    assert counts() == [("01", "01", 2, 2), ("01", "02", 1, 3), ("02", "02", 1, 1)]
    written = {p: os.path.getmtime(p) for p, _, _ in os.walk(f"{tmp_dir}/counts") if "run_day=" in p}
    daily.refresh_daily_counts(daily.captured_events(second), days[2], tmp_dir)  # an event that an earlier run has taken in
    daily.refresh_daily_counts(daily.captured_events(first), days[3], tmp_dir)
    assert counts() == [("01", "01", 2, 2), ("01", "02", 1, 3), ("01", "04", 1, 4), ("02", "02", 1, 1)]
    assert all(os.path.getmtime(p) == t for p, t in written.items())


def test_daily_runs_read_only_their_own_events(spark, tmp_dir, monkeypatch):
    rows = [edit(i, i % 3 * DAY) for i in range(9)]
    spark.createDataFrame(rows, EVENT).withColumn("server_name", daily.F.lit("s")).write.parquet(f"{tmp_dir}/change_events.parquet")
    refresh, plans = daily.refresh_daily_counts, []

    def watched(events, run_day, folder):
        plans.append(events.where(daily.F.col("run_day") == run_day)._jdf.queryExecution().executedPlan().toString())
        refresh(events, run_day, folder)

    monkeypatch.setattr(daily, "refresh_daily_counts", watched)
    assert {r.added_events for r in daily.daily_activity_refresh_job(spark, tmp_dir).collect()} == {3}
    assert len(plans) == 3
    assert all("PartitionFilters: [isnotnull(run_day" in p and "Exchange" not in p for p in plans)


def plain_history(rows: list[tuple]) -> list[tuple]:
    """From (document, requested_at, response_id, fields)."""
    out = []
    for document, own in itertools.groupby(sorted(rows, key=lambda r: r[:3]), lambda r: r[0]):
        versions = [list(g) for _, g in itertools.groupby(own, lambda r: r[3])]
        ends = [v[0][1] for v in versions[1:]] + [None]
        out += [(document, i, v[0][1], end, len(v), *v[0][3]) for i, (v, end) in enumerate(zip(versions, ends), 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_of_fetched_documents(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    responses = spark.read.parquet(f"{tables}/raw_responses.parquet")
    requests = {r.response_id: r for r in responses.select("response_id", "url", "requested_at").collect()}
    rows = []
    for r in metadata_fields(kept_documents(responses)).collect():
        path = "/" + requests[r.response_id].url.split("://", 1)[1].split("?")[0].partition("/")[2].lower()
        rows.append((path, requests[r.response_id].requested_at, r.response_id, tuple(r)[1:5]))
    assert_same_rows(spark_rows(history.metadata_version_history_job(spark, tables)), plain_history(rows))


def test_versions_that_return(spark):
    # Made-up documents of one field; the third fetch fails.
    def body(title):
        return json.dumps({"chart": {"title": title}})

    bodies = [body("a"), body("a"), "{", body(None), body(None), body("a"), body("a")]
    rows = [(i, "http://x/D?q", dt.datetime(2025, 1, 1 + i // 2, tzinfo=dt.timezone.utc), 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame([*rows, rows[0]], "response_id bigint, url string, requested_at timestamp, status int, body string")
    got = sorted((r.document, r.version, r.fetches, r.title, r.valid_to is None) for r in history.version_history(responses).collect())
    assert got == [("/d", 1, 2, "a", False), ("/d", 2, 2, None, False), ("/d", 3, 2, "a", True)]
