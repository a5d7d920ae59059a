"""The relational helpers, column cleaning, lineage and SQL over named tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from driftwood.functions.lineage import with_lineage
from driftwood.functions.names import sanitize_columns
from driftwood.operators import relational as r
from driftwood.sources.tables import ensure_schema, overwrite_table, read_table, sql, table_exists


def frame(spark):
    rows = [("a", 2010, 1.0), ("a", 2012, 3.0), ("b", 2011, None), (None, 2015, 5.0), ("c", 2009, 9.0), ("b", 2013, float("nan"))]
    return spark.createDataFrame(rows, "entity string, year bigint, v double")


def test_filters_and_projection(spark):
    df = frame(spark)
    kept = r.where_all(r.project(df, "entity", "year", "v"), r.at_least("year", 2010), r.not_null("v"), r.usable_number("v"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([("a", 2010, 1.0), ("a", 2012, 3.0), (None, 2015, 5.0)], key=repr)
    assert r.project(df).columns == df.columns
    assert [x.entity for x in df.where(r.equals("entity", "b")).collect()] == ["b", "b"]


def test_rename_constant_and_aggregates(spark):
    df = r.with_constant(r.rename(frame(spark), {"entity": "name"}), "tag", "t")
    assert df.columns == ["name", "year", "v", "tag"] and {x.tag for x in df.collect()} == {"t"}
    clean = frame(spark).where(r.usable_number("v"))
    avg = {x.entity: x.avg_v for x in r.group_avg(clean, ["entity"], "v").collect()}
    assert avg == {"a": 2.0, None: 5.0, "c": 9.0}
    assert {x.entity: x.max_v for x in r.group_max(clean, ["entity"], "v").collect()}["a"] == 3.0
    assert r.row_count(frame(spark)).first()["count"] == 6
    counts = {x.entity: x["count"] for x in r.group_count(frame(spark), ["entity"]).collect()}
    assert counts == {"a": 2, "b": 2, None: 1, "c": 1}


def test_sorting_and_limits(spark):
    df = frame(spark).select("entity", "v")
    asc = [x.v for x in r.sort(df.where(F.col("v").isNull() | ~F.isnan("v")), ["v"]).collect()]
    assert asc[0] is None and asc[1:] == [1.0, 3.0, 5.0, 9.0]
    desc = [x.v for x in r.sort(df.where(F.col("v").isNull() | ~F.isnan("v")), ["v"], descending=True).collect()]
    assert desc[-1] is None and desc[:-1] == [9.0, 5.0, 3.0, 1.0]
    ties = spark.createDataFrame([("b", 1), ("a", 1), ("c", 0)], "k string, n bigint")
    assert [x.k for x in r.top_k(ties, "n", 2, tie_break=["k"]).collect()] == ["a", "b"]
    assert [x.k for x in r.preview(ties, 2, order_by=["k"]).collect()] == ["a", "b"]
    assert r.fan_out(ties, 5).rdd.getNumPartitions() == 5


def test_sanitize_and_lineage(spark, tmp_dir):
    df = spark.createDataFrame([(1, 2)], "`Output (t/person)` int, `_c1` int")
    assert sanitize_columns(df).columns == ["Output_t_person", "c1"]
    spark.range(3).write.parquet(f"{tmp_dir}/p")
    clock = dt.datetime(2025, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
    tagged = with_lineage(spark.read.parquet(f"{tmp_dir}/p"), clock=clock).collect()
    assert {x.load_date for x in tagged} == {dt.date(2025, 3, 10)}
    assert all(x.source_filename.startswith(tmp_dir) and "file:" not in x.source_filename for x in tagged)


def test_named_tables_and_sql(spark, tmp_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    ensure_schema(spark, ns, f"{tmp_dir}/wh")
    overwrite_table(spark.range(4).toDF("id"), f"{ns}.ids")
    assert table_exists(spark, f"{ns}.ids") and read_table(spark, f"{ns}.ids").count() == 4
    got = sql(spark, "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE id >= :lo", t=f"{ns}.ids", lo=2).first()["n"]
    assert got == 2
