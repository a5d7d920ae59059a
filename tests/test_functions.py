"""Column-name cleaning, strict JSON, feed-line decoding and hashing on hand-built rows."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwood.functions.hashing import fnv1a64_python, fnv1a64_unit
from driftwood.functions.json import is_strict_json_object, is_strict_json_value
from driftwood.functions.names import clean_name, clean_names, dedupe_names


def test_clean_names_golden():
    raw = ["Entity", "Output (t/person)", "a.b-c", "()", "_c4", "share [%]", "A b c"]
    assert clean_names(raw) == ["Entity", "Output_t_person", "a_b_c", "unnamed_col_3", "c4", "share_[%]", "A_b_c_2"]


def test_clean_name_keeps_case_brackets_and_unicode():
    assert clean_name("Émissions: total\\x", 0) == "Émissions:_total\\x"
    assert clean_name("__a__b__", 5) == "a_b"
    assert clean_name("", 2) == "unnamed_col_2"


@given(st.lists(st.text(max_size=12), max_size=12))
@settings(max_examples=200, deadline=None)
def test_cleaned_names_unique_and_stable(names):
    out = clean_names(names)
    assert len({n.lower() for n in out}) == len(out)
    assert clean_names(names) == out
    assert all(n for n in out)


def test_dedupe_respects_taken_names():
    assert dedupe_names(["a", "A", "b"], taken=["a_2"]) == ["a", "A_3", "b"]


def _python_strict_object(text: str) -> bool:
    """Strict single JSON object: no NaN/Infinity, nothing after the value, duplicate keys allowed."""

    def bad_constant(_):
        raise ValueError("non-standard constant")

    try:
        decoder = json.JSONDecoder(parse_constant=bad_constant)
        value, end = decoder.raw_decode(text)
    except ValueError:
        return False
    if text[end:].strip(" \t\r\n"):
        return False
    if text[:1] in " \t\r\n":
        return False
    return isinstance(value, dict)


# Made-up feed lines covering every decoding rule.
FEED_LINES = [
    ('data: {"id":1,"title":"A"}', True, "A"),
    ('{"id":2}', True, "No title"),
    ('\tdata:{"id":3,"title":null}\r', True, None),
    ('data: {"id":4,"id":5}', True, "No title"),
    ("", False, None),
    (":ok", False, None),
    ("event: message", False, None),
    ('id: [{"offset":1}]', False, None),
    ("data: [1,2]", False, None),
    ('data: {"id":6', False, None),
    ("data: {oops}", False, None),
    ("data: {'id':7}", False, None),
    ('data: {"id":8} {"id":9}', False, None),
    ('data: {"a":NaN}', False, None),
    ('data: {"a":1}]  [{"b":1}', False, None),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(1, i, line) for i, (line, _, _) in enumerate(FEED_LINES)]
    return spark.createDataFrame(rows, "capture_id bigint, seq bigint, line string")


def test_strict_value_accepts_scalars_and_rejects_bom(spark):
    df = spark.createDataFrame([("1",), ('"x"',), ("﻿{}",), ("{} {}",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(is_strict_json_value(F.col("t"))).collect()]
    assert got == [True, True, False, False, False, False]
    objs = [r[0] for r in df.select(is_strict_json_object(F.col("t"))).collect()]
    assert objs == [False, False, False, False, False, False]


def test_fnv_matches_python(spark):
    texts = ["", "a", "meta-id-1", "é漢字", "x" * 300]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fnv1a64_unit("t")).collect()]
    for t, g in zip(texts, got):
        assert g == pytest.approx(fnv1a64_python(t) / 2**64, rel=1e-12, abs=1e-15)
    assert fnv1a64_python("") == 0xCBF29CE484222325


def test_text_fields_hold_only_strings(spark):
    from pyspark.sql import types as T

    from driftwood.functions.json import parse_fields_strict

    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("id", T.LongType())])
    rows = ['{"title":"A","id":1}', '{"title":12,"id":"2"}', '{"title":null}', '{"title":{"x":1},"id":3}', '{"title":"a","title":5}', "{oops"]
    df = spark.createDataFrame([(r,) for r in rows], "p string")
    got = [tuple(r[0]) if r[0] is not None else None for r in df.select(parse_fields_strict(F.col("p"), schema)).collect()]
    assert got[:5] == [("A", 1), (None, None), (None, None), (None, 3), (None, None)]
    assert got[5] in (None, (None, None))


def test_text_that_brings_members_or_elements_of_its_own_is_not_json(spark):
    texts = ['{"a":1},"x":{"b":2}', '1,"x":2', "1,2", "1],[2", "[1]", '{"a":1}', "null", "", " 7 ", '"s"']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    got = [r[0] for r in rows.select(is_strict_json_value(F.col("t"))).collect()]
    assert got == [False, False, False, False, True, True, True, False, True, True]
