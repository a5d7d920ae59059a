"""Physical plans keep the properties the queries rely on at scale."""

from __future__ import annotations

from driftwood.plans import events
from driftwood.sources.tables import load


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(events.bot_share_by_server(load(spark, sf001, "change_events")))
    assert "ReadSchema: struct<bot:boolean,server_name:string,meta:struct<id:string>>" in plan


def test_site_list_is_the_only_broadcast(spark, sf001):
    plan = plan_text(events.edits_by_language(load(spark, sf001, "change_events"), load(spark, sf001, "sites")))
    assert plan.count("BroadcastExchange") == 1
