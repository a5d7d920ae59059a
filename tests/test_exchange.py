"""CSV and JSON round trips, widening appends and overwrites on hand-built rows."""

from __future__ import annotations

import collections
import os
import uuid

from pyspark.sql import types as T

from driftwood.sources.files import append_json, export_csv, list_files, read_exported_csv
from driftwood.sources.tables import append_evolving, ensure_schema, overwrite_table

# Made-up text values with every kind of awkward content.
ODD_TEXT = ["", None, " pad ", "\tlead", "trail\r", 'say "hi"', "a,b", "line1\nline2", "crlf\r\nx", "\\N", "漢字 é", "null", '""']


def test_csv_round_trip_is_lossless(spark, tmp_dir):
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(ODD_TEXT, reversed(ODD_TEXT)))]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    export_csv(df, f"{tmp_dir}/out", files=3)
    back = read_exported_csv(spark, f"{tmp_dir}/out", schema)
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(rows)
    files = list_files(spark, f"{tmp_dir}/out", glob="*.csv").collect()
    assert len(files) == 3
    for f in files:
        with open(f.path, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "id,a,b"


def test_export_overwrites_folder(spark, tmp_dir):
    df = spark.range(10).toDF("id")
    export_csv(df, f"{tmp_dir}/out", files=5)
    export_csv(df.limit(2), f"{tmp_dir}/out", files=1)
    assert read_exported_csv(spark, f"{tmp_dir}/out", "id bigint").count() == 2


def test_json_append_skips_empty_batches(spark, tmp_dir):
    df = spark.createDataFrame([(1, "x", None), (2, None, (3, 4))], "id bigint, t string, s struct<a:bigint,b:bigint>")
    assert append_json(df.where("id = 1"), f"{tmp_dir}/j")
    before = len(os.listdir(f"{tmp_dir}/j"))
    assert not append_json(df.where("id > 5"), f"{tmp_dir}/j")
    assert len(os.listdir(f"{tmp_dir}/j")) == before
    append_json(df.where("id = 2"), f"{tmp_dir}/j")
    back = spark.read.schema(df.schema).json(f"{tmp_dir}/j")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_append_evolving_widens(spark, tmp_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    ensure_schema(spark, ns, f"{tmp_dir}/wh")
    table = f"{ns}.t"
    append_evolving(spark.createDataFrame([(1, "a")], "id bigint, title string"), table)
    append_evolving(spark.createDataFrame([("b", 2, "u", True)], "title string, id bigint, user string, bot boolean"), table)
    got = sorted(map(tuple, spark.table(table).select("id", "title", "user", "bot").collect()))
    assert got == [(1, "a", None, None), (2, "b", "u", True)]
    assert [f.dataType.simpleString() for f in spark.table(table).schema.fields] == ["bigint", "string", "string", "boolean"]


def test_overwrite_twice_keeps_one_copy(spark, tmp_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        ensure_schema(spark, ns, f"{tmp_dir}/wh")
        overwrite_table(spark.range(5).toDF("id"), f"{ns}.t")
    assert spark.table(f"{ns}.t").count() == 5
