"""Dealing documents out to shards of bounded size by extendible hashing.

The first bits of a document's hash name its shard. All documents begin in one shard; only shards over the
byte limit are split, on one more bit, until each fits. Shards that fit never change again, so the
directory is deep only where there is much data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.row_keys import content, with_row_keys
from driftwood.session import scratch_root

HASH_BITS = 64


def _prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of the hash, as a number."""
    if isinstance(depth, int):
        return F.shiftrightunsigned("hash", HASH_BITS - depth) if depth else F.lit(0).cast("bigint")
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(F.expr(f"shiftrightunsigned(hash, {HASH_BITS} - depth)"))


def shard_directory(sized: DataFrame, limit: int) -> DataFrame:
    """``depth``, ``prefix``, ``shard_bytes`` and ``shard_rows`` of every shard, from rows of ``hash`` and ``n_bytes``.

    Rows with equal hashes can't be told apart; a shard of such rows may exceed the limit.
    """
    scratch_root(sized.sparkSession)
    open_rows = sized.groupBy("hash").agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n")).checkpoint()
    directory = None
    for depth in range(HASH_BITS + 1):
        sums = open_rows.groupBy(_prefix(depth).alias("prefix")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"), F.count(F.lit(1)).alias("hashes")
        )
        sums = sums.withColumn("full", (F.col("shard_bytes") > limit) & (F.col("hashes") > 1)).checkpoint()
        fitting = sums.where("NOT full").select(F.lit(depth).alias("depth"), "prefix", "shard_bytes", "shard_rows")
        directory = fitting if directory is None else directory.union(fitting)
        full = sums.where("full").select(F.col("prefix").alias("full_prefix"))
        if full.isEmpty():
            break
        open_rows = open_rows.join(full, _prefix(depth) == F.col("full_prefix"), "left_semi").checkpoint()
    return directory


def _shards(sized: DataFrame, limit: int) -> DataFrame:
    """``hash``, ``shard``, ``shard_bytes`` and ``shard_rows`` of every hash among rows of ``hash`` and ``n_bytes``."""
    directory = shard_directory(sized, limit).checkpoint()
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]  # 65 at most
    hashes = sized.select("hash").distinct()
    places = hashes.withColumn("depth", F.explode(F.lit(depths or [0]).cast("array<int>"))).withColumn("prefix", _prefix(F.col("depth")))
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return places.join(directory, ["depth", "prefix"]).select("hash", name.alias("shard"), "shard_bytes", "shard_rows")


def _n_bytes(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")


def assign_shards(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes``, ``shard`` (its hash bits as text), ``shard_bytes`` and ``shard_rows``.

    Sizes are those of the UTF-8 text; NULL has none. A document over the limit has a shard of its own.
    Rows are placed one by one, also those that repeat an id or have none.
    """
    rows = docs.select(F.col(id_col).alias("id"), _n_bytes(text_col).alias("n_bytes"), content(id_col, text_col).alias("same"))
    sized = with_row_keys(rows, "same", "hash").drop("same").checkpoint()
    return sized.join(_shards(sized, limit), "hash").select(F.col("id").alias(id_col), "n_bytes", "shard", "shard_bytes", "shard_rows")


def write_shards(docs: DataFrame, path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as Parquet, one folder ``shard=...`` for each shard."""
    rows = docs.select(F.struct("*").alias("doc"), _n_bytes(text_col).alias("n_bytes"), content(id_col, text_col).alias("same"))
    rows = with_row_keys(rows, "same", "hash").checkpoint()
    placed = rows.join(_shards(rows.select("hash", "n_bytes"), limit), "hash")
    columns = [F.col("doc").getField(c).alias(c) for c in docs.columns if c != "shard"]
    placed = placed.select(*columns, F.concat(F.lit("s"), "shard").alias("shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
