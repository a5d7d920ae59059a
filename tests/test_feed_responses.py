"""Feed-line and fetched-document queries against plain-Python versions over the sf0.01 tables."""

from __future__ import annotations

import collections
import json
import os
import re

import pytest

from driftwood.plans import responses


def _strip(text: str) -> str:
    return text.strip(" \t\r\n\f\v")


def _payload(line: str) -> str:
    text = _strip(line)
    if text.startswith("data:"):
        text = _strip(text[5:])
    return text


def _strict(text: str):
    """The parsed value when ``text`` is exactly one strict JSON value, else None (last key wins)."""

    def bad(_):
        raise ValueError

    if not text or text[0] in " \t\r\n":
        return None
    try:
        value, end = json.JSONDecoder(parse_constant=bad).raw_decode(text)
    except ValueError:
        return None
    return None if text[end:].strip(" \t\r\n") else (value,)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def lines(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "feed_lines.parquet"))


@pytest.fixture(scope="module")
def py_lines(lines):
    return [r.asDict() for r in lines.collect()]


def _kept(py_lines):
    for r in py_lines:
        text = _payload(r["line"])
        parsed = _strict(text) if text.startswith("{") and text.endswith("}") else None
        if parsed is not None and isinstance(parsed[0], dict):
            yield r, text, parsed[0]


def _typed(obj, key, kind):
    v = obj.get(key)
    if kind == "long":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module")
def raw(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "raw_responses.parquet"))


def _kept_docs(raw):
    out = {}
    for r in raw.collect():
        body = r.body
        if r.status is not None and 200 <= r.status <= 299 and body is not None and _strict(body) is not None:
            out[r.response_id] = body
    return out


def test_metadata_capture_and_fields(raw):
    docs = _kept_docs(raw)
    got = {r.response_id: r.raw_response for r in responses.kept_documents(raw).collect()}
    assert got == docs
    fields = {r.response_id: r for r in responses.metadata_fields(responses.kept_documents(raw)).collect()}
    for rid, body in docs.items():
        doc = json.loads(body)
        chart = doc.get("chart") if isinstance(doc, dict) else None
        chart = chart if isinstance(chart, dict) else {}
        col = ((doc.get("columns") or {}) if isinstance(doc, dict) else {}).get("emissions_total_per_capita") or {}
        sel = chart.get("selection")
        assert fields[rid].title == chart.get("title")
        assert fields[rid].unit == col.get("unit")
        assert fields[rid].last_updated == col.get("lastUpdated")
        assert fields[rid].selection_size == (len(sel) if isinstance(sel, list) else None)


def test_response_outcomes(raw):
    seen = {}
    for r in raw.collect():
        seen.setdefault(r.response_id, r)
    counts = collections.Counter()
    for r in seen.values():
        path = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", r.url).group(1).lower()
        if r.status is None:
            outcome = "timeout"
        elif not 200 <= r.status <= 299:
            outcome = "http_error"
        elif r.body is None or _strict(r.body) is None:
            outcome = "not_json"
        else:
            outcome = "ok"
        counts[(path, outcome)] += 1
    got = {(r.document, r.outcome): r.requests for r in responses.response_outcomes(raw).collect()}
    assert got == dict(counts)


def test_raw_documents_keep_names_and_empty_files(spark, tmp_dir):
    from driftwood.sources.files import read_raw_documents

    texts = {"a%20b.json": '{"x": 1}\n', "c d.json": "é", "empty.json": ""}
    for name, text in texts.items():
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write(text)
    got = {r.path: r.raw_response for r in read_raw_documents(spark, tmp_dir).collect()}
    assert got == {f"{tmp_dir}/{name}": text for name, text in texts.items()}
