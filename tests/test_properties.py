"""Properties: CSV export and reload preserve any text exactly; ingest results do not depend on batch size."""

from __future__ import annotations

import collections
import os
import tempfile
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from driftwood.sources.files import export_csv, read_exported_csv
from driftwood.sources.tables import ensure_schema
from driftwood.streaming.ingest import ingest, read_bronze

# Text drawn from characters that stress CSV quoting: separators, quotes, line breaks, padding.
AWKWARD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t;é漢\\')), max_size=8)
CELLS = st.one_of(st.none(), AWKWARD)
SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


@given(st.lists(st.tuples(CELLS, CELLS), min_size=1, max_size=12))
@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_csv_round_trip_law(spark, rows):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    out = tempfile.mkdtemp(prefix="prop-csv-")
    export_csv(spark.createDataFrame(data, SCHEMA), f"{out}/x", files=3)
    back = read_exported_csv(spark, f"{out}/x", SCHEMA)
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(data)


def _land(folder: str, rows_per_file: list[int]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, n in enumerate(rows_per_file):
        path = f"{folder}/f{i:03d}.csv"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("id,label\n" + "".join(f'{i * 100 + j},"v, {j}"\n' for j in range(n)))
        os.utime(path, (1_000 + i, 1_000 + i))


def test_ingest_independent_of_batch_size(spark: SparkSession, tmp_dir):
    sizes = [3, 0, 5, 1, 4, 2, 6]
    results = []
    for per_batch in (1, 3, None):
        root = f"{tmp_dir}/run-{per_batch}"
        _land(f"{root}/land", sizes)
        ns = f"t_{uuid.uuid4().hex[:8]}"
        ensure_schema(spark, ns, f"{root}/wh")
        ingest(spark, f"{root}/land", f"{ns}.t", state_dir=f"{root}/state", format="csv", max_files_per_trigger=per_batch, lineage=False)
        results.append(collections.Counter(tuple(r) for r in read_bronze(spark, f"{ns}.t").select("id", "label").collect()))
    assert results[0] == results[1] == results[2]
    assert sum(results[0].values()) == sum(sizes)
