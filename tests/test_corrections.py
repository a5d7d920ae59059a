"""Corrected files replace their rows: content, schema changes, repeated runs, and runs that stopped midway."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from driftwood.sources.tables import ensure_schema
from driftwood.streaming import corrections
from driftwood.streaming.ingest import ingest, read_bronze


def land(root: str, name: str, rows: list[dict], modified: int) -> None:
    path = f"{root}/land/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(json.dumps(r) + "\n" for r in rows)
    os.utime(path, (modified, modified))


@pytest.fixture()
def landing(spark, tmp_dir):
    root, name = f"{tmp_dir}/it's here", f"c_{uuid.uuid4().hex[:8]}"
    ensure_schema(spark, name, f"{root}/wh")
    for i in range(5):
        land(root, f"a b+{i}.json", [{"id": i, "text": "old"}, {"id": i, "text": "old"}], 1000 + i)

    def run() -> dict[str, list]:
        ingest(spark, f"{root}/land", f"{name}.t", state_dir=f"{root}/state", format="json", hints="id bigint",
               max_files_per_trigger=2, corrections=True)
        return held()

    def held() -> dict[str, list]:
        rows: dict[str, list] = {}
        for r in read_bronze(spark, f"{name}.t").collect():
            rows.setdefault(os.path.basename(r.source_filename), []).append((r.id, r.text))
        return rows

    return root, f"{name}.t", run, held


def test_corrected_files_replace_their_rows(spark, landing):
    root, table, run, _ = landing
    before = run()
    assert before == {f"a b+{i}.json": [(i, "old")] * 2 for i in range(5)}
    land(root, "a b+1.json", [{"id": 11, "text": "new", "more": "x"}], 2000)
    land(root, "a b+3.json", [], 2000)
    land(root, "later.json", [{"id": 9, "text": "first"}], 2000)
    want = before | {"a b+1.json": [(11, "new")], "later.json": [(9, "first")]}
    del want["a b+3.json"]
    assert run() == want
    assert [r.more for r in read_bronze(spark, table).where("id = 11").collect()] == ["x"]
    assert run() == want
    land(root, "a b+0.json", [{"id": 7, "text": "newer"}], 3000)  # in the same batch as a file corrected before
    land(root, "a b+3.json", [{"id": 3, "text": "back"}], 3000)
    want |= {"a b+0.json": [(7, "newer")], "a b+3.json": [(3, "back")]}
    assert run() == want
    spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    land(root, "last.json", [{"id": 1, "text": "last"}], 4000)
    assert run() == want | {"last.json": [(1, "last")]}


def test_stop_before_the_switch(landing, monkeypatch):
    root, _, run, held = landing
    before = run()
    land(root, "a b+2.json", [{"id": 2, "text": "new"}], 2000)
    switch, calls = corrections.switch_partitions, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        switch(*args)

    monkeypatch.setattr(corrections, "switch_partitions", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    assert held() == before
    monkeypatch.undo()
    assert run() == before | {"a b+2.json": [(2, "new")]}
