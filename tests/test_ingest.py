"""The incremental ingest on small landing folders built by the tests."""

from __future__ import annotations

import json
import os
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from driftwood.sources.files import FormatDetectionError, detect_format, detect_formats, list_files
from driftwood.sources.tables import ensure_schema
from driftwood.streaming.ingest import DEFAULT_RESCUE_COLUMN, ingest, read_bronze
from driftwood.streaming.jobs import run_bronze_job
from driftwood.streaming.schema_log import SchemaLog


def write(path: str, text: str, mtime: float | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def ws(spark, tmp_dir):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    ensure_schema(spark, ns, f"{tmp_dir}/warehouse")
    return tmp_dir, ns


@pytest.mark.parametrize(
    "names,expected",
    [
        (["a.csv", "b.json"], "csv"),
        (["a.json", "b.csv"], "json"),
        (["a.txt", "b.json"], "json"),
        (["a.CSV", "b.csv.gz", "c.parquet"], "no supported format"),
    ],
)
def test_format_detection(spark, tmp_dir, names, expected):
    for n in names:
        write(f"{tmp_dir}/land/{n}", "x\n")
    try:
        got = detect_format(spark, f"{tmp_dir}/land")
    except FormatDetectionError as exc:
        got = str(exc)
    assert got == expected


def test_format_detection_empty_dir(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/empty")
    with pytest.raises(FormatDetectionError, match="empty directory"):
        detect_format(spark, f"{tmp_dir}/empty")
    files = spark.createDataFrame([("/x/", None)], "landing_dir string, path string")
    assert detect_formats(files).first()["error"] == "empty directory"


def test_format_detection_in_path_order(spark, tmp_dir):
    for n in ["a b%20/z.json", "a b.csv/_x.csv", "a c.csv", "_k=1/a.csv", ".a/a.csv", "a.txt"]:
        write(f"{tmp_dir}/_l[1] %41/{n}", "")
    assert detect_format(spark, f"{tmp_dir}/_l[1] %41") == "json"
    with pytest.raises(FormatDetectionError, match="empty directory"):
        detect_format(spark, f"{tmp_dir}/missing")


def test_format_detection_takes_no_call_for_each_file(spark, tmp_dir, monkeypatch):
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(a) or send(*a, **k))
    for i in range(400):
        write(f"{tmp_dir}/many/{i}.csv", "x\n")
    assert detect_format(spark, f"{tmp_dir}/many") == "csv"
    assert 0 < len(calls) < 400


def test_listing_includes_empty_files_and_odd_names(spark, tmp_dir):
    write(f"{tmp_dir}/l/a b[1]=x.csv", "")
    write(f"{tmp_dir}/l/sub/c.json", "{}\n")
    got = {r.path.rsplit("/", 1)[-1]: r.length for r in list_files(spark, f"{tmp_dir}/l").collect()}
    assert got == {"a b[1]=x.csv": 0, "c.json": 3}


def test_csv_ingest_binds_by_name_and_is_incremental(spark, ws):
    root, ns = ws
    land, state, table = f"{root}/land", f"{root}/state", f"{ns}.bronze"
    write(f"{land}/a.csv", "﻿entity,code,year\r\nQulo,X1,1999\r\n\r\n\"Q, A\nB\",X2,2000\r\n", 1_000)
    write(f"{land}/b.csv", "year,entity,code\n2001,Zed,X3\n", 2_000)
    write(f"{land}/h.csv", "entity,code,year\n", 3_000)
    first = ingest(spark, land, table, state_dir=state, format="csv")
    rows = {(r.entity, r.code, r.year) for r in read_bronze(spark, table).collect()}
    assert rows == {("Qulo", "X1", "1999"), ("Q, A\nB", "X2", "2000"), ("Zed", "X3", "2001")}
    assert first.rows == 3
    again = ingest(spark, land, table, state_dir=state, format="csv")
    assert again.rows == 0 and read_bronze(spark, table).count() == 3
    # A wider file in a subfolder adds its column; older rows read NULL there.
    write(f"{land}/drift/c.csv", "Entity,Code,Year,New Test-Column\nW,X4,2002,v\n", 4_000)
    ingest(spark, land, table, state_dir=state, format="csv")
    df = read_bronze(spark, table)
    assert df.count() == 4
    assert df.where(F.col("New_Test_Column").isNotNull()).count() == 1
    lineage = {r.source_filename.rsplit("/", 1)[-1] for r in df.select("source_filename").collect()}
    assert lineage == {"a.csv", "b.csv", "c.csv"}
    versions = SchemaLog(spark, state).versions()
    assert [v.added for v in versions] == [["entity", "code", "year"], ["New_Test_Column"]]


def test_state_must_not_sit_in_landing_folder(spark, ws):
    root, ns = ws
    write(f"{root}/land/a.csv", "a\n1\n")
    with pytest.raises(ValueError):
        ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/land/_state", format="csv")


def test_type_inference_hints_and_rescue_for_csv(spark, ws):
    root, ns = ws
    land = f"{root}/land"
    write(f"{land}/a.csv", "entity,year,value,flag\nA,2019,1.5,true\nB,n/a,NaN,FALSE\nC, 2020,\"1,234.5\",\n")
    table = f"{ns}.typed"
    ingest(
        spark, land, table, state_dir=f"{root}/state", format="csv", infer_types=True,
        hints="year BIGINT, value DOUBLE", rescued_column=DEFAULT_RESCUE_COLUMN,
    )
    got = {r.entity: r for r in read_bronze(spark, table).collect()}
    assert got["A"].year == 2019 and got["A"].value == 1.5 and got["A"].flag is True
    assert got["B"].year is None and json.loads(got["B"][DEFAULT_RESCUE_COLUMN]) == {"year": "n/a"}
    assert got["B"].value != got["B"].value  # NaN fits a double
    assert json.loads(got["C"][DEFAULT_RESCUE_COLUMN]) == {"year": " 2020", "value": "1,234.5"}
    assert got["A"][DEFAULT_RESCUE_COLUMN] is None
    types = {c.name: c.type for c in SchemaLog(spark, f"{root}/state").latest().columns}
    assert types == {"entity": "string", "year": "bigint", "value": "double", "flag": "boolean"}


def test_json_rescue_golden(spark, ws):
    root, ns = ws
    land = f"{root}/land"
    lines = [
        '{"id":1,"bot":true}',
        '{"id":null}',
        '{"id":"abc","bot":false}',
        '{"id":1.5,"bot":true}',
        '{"id":2,"extra":7}',
        "{oops}",
        "   ",
    ]
    write(f"{land}/a.json", "\n".join(lines) + "\n")
    table = f"{ns}.events"
    ingest(
        spark, land, table, state_dir=f"{root}/state", format="json", hints="id BIGINT, bot BOOLEAN",
        evolution="none", rescued_column=DEFAULT_RESCUE_COLUMN, lineage=False,
    )
    got = sorted(
        [(r.id, r.bot, json.loads(r[DEFAULT_RESCUE_COLUMN]) if r[DEFAULT_RESCUE_COLUMN] else None) for r in read_bronze(spark, table).collect()],
        key=repr,
    )
    expected = sorted(
        [
            (1, True, None),
            (None, None, None),
            (None, False, {"id": "abc"}),
            (None, True, {"id": "1.5"}),
            (2, None, {"extra": "7"}),
            (None, None, {"_corrupt_record": "{oops}"}),
        ],
        key=repr,
    )
    assert got == expected


def test_crash_before_commit_replays_once(spark, ws):
    root, ns = ws
    land, state, table = f"{root}/land", f"{root}/state", f"{ns}.events"
    for i in range(5):
        write(f"{land}/f{i}.json", "".join(f'{{"id":{i * 10 + j}}}\n' for j in range(i + 1)), 1_000 + i)
    with pytest.raises(Exception, match="failure drill"):
        ingest(spark, land, table, state_dir=state, format="json", max_files_per_trigger=2, fail_after_write=1)
    ingest(spark, land, table, state_dir=state, format="json", max_files_per_trigger=2)
    ids = sorted(r.id for r in read_bronze(spark, table).select(F.col("id").cast("bigint").alias("id")).collect())
    assert ids == sorted(i * 10 + j for i in range(5) for j in range(i + 1))


def test_rate_limit_and_new_session_resume(spark, ws):
    root, ns = ws
    land, state, table = f"{root}/land", f"{root}/state", f"{ns}.events"
    for i in range(7):
        write(f"{land}/f{i}.json", f'{{"id":{i}}}\n' if i != 3 else "", 1_000 + i)
    result = ingest(spark, land, table, state_dir=state, format="json", max_files_per_trigger=3)
    assert [b.files for b in result.batches] == [3, 3, 1]
    assert sum(b.rows for b in result.batches) == 6
    write(f"{land}/late.json", '{"id":99}\n', 10)  # an old modification time
    fresh = spark.newSession()
    again = ingest(fresh, land, table, state_dir=state, format="json", max_files_per_trigger=3)
    assert again.rows == 1 and read_bronze(fresh, table).count() == 7


def test_event_feed_ingest_lands_and_ingests(spark, ws):
    from driftwood.streaming.jobs import event_feed_ingest

    root, ns = ws
    # Made-up feed lines: two captures, one with no valid event.
    lines = [
        (1, 0, ":ok"),
        (1, 1, 'data: {"id":1,"title":"A","bot":"yes","namespace":0}'),
        (1, 2, 'data: {"id":2,"title":"B","bot":false,"extra":{"k":1}}'),
        (1, 3, 'data: {"id":3}'),
        (2, 0, "event: message"),
        (2, 1, "data: {broken"),
    ]
    df = spark.createDataFrame(lines, "capture_id bigint, seq bigint, line string")
    result = event_feed_ingest(spark, df, f"{root}/raw", f"{ns}.wiki", f"{root}/state", limit=2)
    got = {r.id: r for r in read_bronze(spark, f"{ns}.wiki").collect()}
    assert set(got) == {1, 2} and result.rows == 2
    # Events land under the typed ten-field schema: a misfit is already NULL when landed.
    assert got[1].bot is None and got[1].namespace == 0 and got[1]._rescued_data is None
    assert got[2].bot is False and got[2].title == "B" and got[2].ingested_at is not None
    assert (got[2].capture_id, got[2].seq) == (1, 2)  # fields without a hint get inferred types


def test_stream_to_table_appends_once(spark, ws, tmp_dir):
    from driftwood.streaming.jobs import stream_to_table

    root, ns = ws
    src = f"{tmp_dir}/src"
    spark.range(5).write.parquet(f"{src}/a")
    stream = spark.readStream.schema("id bigint").option("recursiveFileLookup", "true").parquet(src)
    for _ in range(2):
        stream_to_table(stream, f"{ns}.ids", f"{tmp_dir}/cp")
    assert sorted(r.id for r in spark.table(f"{ns}.ids").collect()) == [0, 1, 2, 3, 4]


def test_table_comes_back_after_the_catalog_loses_it(spark, ws):
    root, ns = ws
    land, state, table = f"{root}/land", f"{root}/state", f"{ns}.events"
    write(f"{land}/a.json", '{"id":1,"v":"x"}\n{"id":2}\n', 1_000)
    ingest(spark, land, table, state_dir=state, format="json", hints="id BIGINT")
    # The table is external: dropping the catalog entry keeps its files, as a fresh metastore would.
    spark.sql(f"DROP TABLE {table}")
    write(f"{land}/b.json", '{"id":3,"w":true}\n', 2_000)
    ingest(spark, land, table, state_dir=state, format="json", hints="id BIGINT")
    got = sorted((r.id, r.v) for r in read_bronze(spark, table).collect())
    assert got == [(1, "x"), (2, None), (3, None)]


def test_timeout_stops_and_raises(spark, ws):
    from driftwood.streaming.ingest import IngestTimeout

    root, ns = ws
    for i in range(3):
        write(f"{root}/land/f{i}.json", '{"id":1}\n', 1_000 + i)
    with pytest.raises(IngestTimeout):
        ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format="json", max_files_per_trigger=1, timeout=0.01)


def test_silver_upsert_and_changes(spark, ws):
    from driftwood.streaming.jobs import MeasureSilverUpsert

    root, ns = ws
    silver = MeasureSilverUpsert(spark, f"{ns}.silver", f"{root}/silver")
    hints = "year BIGINT, emissions_total_per_capita DOUBLE"
    run = dict(state_dir=f"{root}/state", format="csv", hints=hints, rescued_column=DEFAULT_RESCUE_COLUMN, on_batch=silver)
    write(f"{root}/land/a.csv", "entity,year,emissions_total_per_capita\n A ,2000,1.0\nB,2000,NaN\nC,2001,4\n", 1_000)
    ingest(spark, f"{root}/land", f"{ns}.bronze", **run)
    first = silver.latest_version()
    write(f"{root}/land/b.csv", "entity,year,emissions_total_per_capita\nA,2000,3.0\nD,1999,2\n , 2000,1\n", 2_000)
    ingest(spark, f"{root}/land", f"{ns}.bronze", **run)
    means = {(r.entity, r.year): (r.value, r.rows) for r in silver.read(spark).collect()}
    assert means == {("A", 2000): (2.0, 2), ("C", 2001): (4.0, 1), ("D", 1999): (2.0, 1)}
    changes = {(r.entity, r.year): (r.old_value, r.new_value) for r in silver.changes(spark, first, silver.latest_version()).collect()}
    assert changes == {("A", 2000): (1.0, 2.0), ("D", 1999): (None, 2.0)}


def test_bronze_job_command_line(spark, tmp_dir, capsys):
    from driftwood.streaming.jobs import main

    write(f"{tmp_dir}/landing/sales/a.csv", "id,amount\n1,2.5\n", 1_000)
    write(f"{tmp_dir}/landing/clicks/b.json", '{"id":1}\n{"id":2}\n', 1_000)
    write(f"{tmp_dir}/landing/notes/c.txt", "free text\n", 1_000)
    prefix = f"cli_{uuid.uuid4().hex[:6]}_"
    code = main(["--landing", f"{tmp_dir}/landing", "--state", f"{tmp_dir}/state", "--namespace-prefix", prefix,
                 "--location-root", f"{tmp_dir}/wh"])
    assert code == 0
    runs = {r["landing_dir"]: r for r in map(json.loads, capsys.readouterr().out.strip().splitlines())}
    assert (runs["sales"]["format"], runs["sales"]["rows"]) == ("csv", 1)
    assert (runs["clicks"]["format"], runs["clicks"]["rows"]) == ("json", 2)
    assert runs["notes"]["format"] is None and runs["notes"]["error"] == "no supported format"
    assert {f"{prefix}bronze", f"{prefix}silver", f"{prefix}gold"} <= {d.name for d in spark.catalog.listDatabases()}


def test_bronze_job_ingests_directories_at_the_same_time(spark, tmp_dir):
    for name in ("a", "b"):
        write(f"{tmp_dir}/landing/{name}/x.csv", "k,v\n1,2\n")
    met = threading.Barrier(2)

    def wait_for_the_other(rows):
        met.wait(timeout=60)
        return rows

    prefix = f"t{uuid.uuid4().hex[:8]}_"
    options = dict(namespace_prefix=prefix, location_root=f"{tmp_dir}/wh", transform=wait_for_the_other)
    runs = run_bronze_job(spark, f"{tmp_dir}/landing", f"{tmp_dir}/state", **options)
    assert [(r.landing_dir, r.files, r.rows) for r in runs] == [("a", 1, 1), ("b", 1, 1)]
    assert [read_bronze(spark, r.table).select("k", "v").first() for r in runs] == [(1, 2), (1, 2)]


def test_processing_time_trigger_runs_until_timeout(spark, ws):
    root, ns = ws
    write(f"{root}/land/a.json", '{"id":1}\n{"id":2}\n', 1_000)
    result = ingest(
        spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format="json",
        trigger="processing_time", processing_interval="1 second", timeout=8,
    )
    assert result.rows == 2 and read_bronze(spark, f"{ns}.t").count() == 2


def test_csv_without_evolution_rescues_unknown_columns(spark, ws):
    root, ns = ws
    write(f"{root}/land/a.csv", "id,name\n1,x\n", 1_000)
    run = dict(state_dir=f"{root}/state", format="csv", evolution="none", rescued_column=DEFAULT_RESCUE_COLUMN, lineage=False)
    ingest(spark, f"{root}/land", f"{ns}.t", **run)
    write(f"{root}/land/b.csv", "id,name,extra\n2,y,z\n", 2_000)
    ingest(spark, f"{root}/land", f"{ns}.t", **run)
    table = read_bronze(spark, f"{ns}.t")
    assert "extra" not in table.columns
    got = {x.id: (x.name, x[DEFAULT_RESCUE_COLUMN]) for x in table.collect()}
    assert got["1"] == ("x", None)
    assert got["2"][0] == "y" and json.loads(got["2"][1]) == {"extra": "z"}


def test_ingest_leaves_the_callers_settings_alone(spark, ws):
    root, ns = ws
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    write(f"{root}/land/a.csv", "id\n1\n", 1_000)
    ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format="csv")
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def _bronze(spark, tmp_dir, name, fmt, content, **options):
    os.makedirs(f"{tmp_dir}/in", exist_ok=True)
    with open(f"{tmp_dir}/in/{name}", "w") as file:
        file.write(content)
    table = f"t_{uuid.uuid4().hex[:8]}"
    ingest(spark, f"{tmp_dir}/in", table, state_dir=f"{tmp_dir}/state", format=fmt, rescued_column="_rescued_data", **options)
    return read_bronze(spark, table)


def test_cells_beyond_the_header_are_rescued(spark, tmp_dir):
    rows = _bronze(spark, tmp_dir, "a.csv", "csv", 'a,b\n1,2\n3,4,LOST\n"5,5",6,\n').orderBy("a").collect()
    assert [(r.a, r.b) for r in rows] == [("1", "2"), ("3", "4"), ("5,5", "6")]
    assert [bool(r._rescued_data) and "LOST" in r._rescued_data for r in rows] == [False, True, False]


def test_long_header_keeps_all_columns(spark, tmp_dir):
    names = [f"c{i}_" + "x" * 1200 for i in range(1000)]
    table = _bronze(spark, tmp_dir, "wide.csv", "csv", ",".join(names) + "\n" + ",".join(map(str, range(1000))) + "\n")
    assert len([c for c in table.columns if c.startswith("c")]) == 1000


def test_json_keys_that_differ_in_case(spark, tmp_dir):
    lines = '{"id":1,"title":"lower"}\n{"id":2,"Title":"UPPER"}\n{"id":3,"title":"a","Title":"b"}\n'
    rows = {r.id: r for r in _bronze(spark, tmp_dir, "a.json", "json", lines, hints="id BIGINT, title STRING").collect()}
    assert rows[1].title == "lower" and rows[2].title == "UPPER" and rows[3].title == "a"
    assert '"b"' in rows[3]._rescued_data and rows[2]._rescued_data is None


def test_misfits_under_another_spelling_are_rescued(spark, tmp_dir):
    lines = '{"id":1,"Bot":"yes"}\n{"ID":"7","bot":true}\n{"ID":8,"BOT":false}\n{"id":9,"n":1,"x":1.5,"o":{"a":1}}\n'
    table = _bronze(spark, tmp_dir, "a.json", "json", lines, hints="id BIGINT, bot BOOLEAN", infer_types=True)
    rows = [(r.id, r.bot, r._rescued_data and json.loads(r._rescued_data)) for r in table.collect()]
    assert sorted(rows, key=str) == [(1, None, {"Bot": "yes"}), (8, False, None), (9, None, None), (None, True, {"ID": "7"})]
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    assert (types["n"], types["x"], types["o"]) == ("bigint", "double", "string")


def test_unknown_keys_that_differ_in_case_are_all_rescued(spark, tmp_dir):
    lines = '{"id":1,"Foo":"a","foo":2,"FOO":null}\n{"id":2,"foo":"b"}\n'
    table = _bronze(spark, tmp_dir, "a.json", "json", lines, hints="id BIGINT", evolution="none")
    assert {r.id: json.loads(r._rescued_data) for r in table.collect()} == {1: {"Foo": "a", "foo": "2"}, 2: {"foo": "b"}}


def test_one_column_csv_export_refuses_null(spark, tmp_dir):
    from driftwood.sources.files import export_csv, read_exported_csv

    rows = spark.createDataFrame([("a",), ("",), ("b",)], "v string")
    export_csv(rows, f"{tmp_dir}/out")
    assert sorted(r.v for r in read_exported_csv(spark, f"{tmp_dir}/out", rows.schema).collect()) == ["", "a", "b"]
    with pytest.raises(Exception, match="one column"):
        export_csv(spark.createDataFrame([("a",), (None,)], "v string"), f"{tmp_dir}/bad")


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_listing_a_batch_takes_few_tasks(spark, ws, fmt):
    root, ns = ws
    for i in range(60):
        write(f"{root}/land/{i}.{fmt}", "id\n7\n" if fmt == "csv" else '{"id": 7}\n', 1_000 + i)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, during = spark.conf.get(setting), []

    def seen(df):
        during.append(int(df.sparkSession.conf.get(setting)))
        return df

    result = ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format=fmt, max_files_per_trigger=50, transform=seen)
    assert [(b.files, b.rows) for b in result.batches] == [(50, 50), (10, 10)]
    assert max(during) < 50 and spark.conf.get(setting) == before


def test_file_counts_of_many_batches(spark, ws):
    # Spark merges its log of files every few batches; an empty file counts, a blank one adds no rows.
    root, ns = ws
    texts = ["", "\n \n", *['{"id": 7}\n'] * 21]
    for i, text in enumerate(texts):
        write(f"{root}/land/{i:02d}.json", text, 1_000 + i)
    result = ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format="json", max_files_per_trigger=2)
    assert [b.files for b in result.batches] == [2] * 11 + [1]
    assert [b.rows for b in result.batches] == [0] + [2] * 10 + [1]


def test_state_is_listed_once_for_many_batches(spark, ws, monkeypatch):
    from driftwood.streaming.jobs import MeasureSilverUpsert
    from driftwood.streaming.schema_log import HadoopFiles

    root, ns = ws
    for i in range(4):
        write(f"{root}/land/{i}.csv", f"entity,year,emissions_total_per_capita\nA,2000,{i}\n", 1_000 + i)
    listed, plain = [], HadoopFiles.list_names
    monkeypatch.setattr(HadoopFiles, "list_names", lambda self, path: listed.append(path) or plain(self, path))
    silver = MeasureSilverUpsert(spark, f"{ns}.silver", f"{root}/silver")
    hints = "year BIGINT, emissions_total_per_capita DOUBLE"
    ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format="csv", hints=hints, max_files_per_trigger=1, on_batch=silver)
    assert [tuple(r) for r in silver.read(spark).collect()] == [("A", 2000, 1.5, 4)]
    # The schema log is also looked up once before its first version and once for it.
    assert listed.count(f"{root}/silver") == 1 and listed.count(f"{root}/state/_schemas") <= 2
