"""Near-duplicate embeddings through a pivot-permutation index.

Some vectors serve as reference points, the pivots. Every vector is described by its nearest pivots; close
vectors share most of them. Inverted lists, one per pivot, bring together vectors that may be close; in a
list the shared pivots of each pair are counted, and pairs that share enough are verified by their cosine
in double precision.

A vector is entered only under the first of its pivots by number, as many as two vectors can have without
sharing enough: pairs that do share enough still meet. A pair is counted in the list of its first shared
pivot only, so links add up without gathering pairs. Equal vectors are one entry with a number of copies.
Long lists are cut into tiles, and every pair of tiles is compared by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components, local_roots
from driftwood.session import scratch_root

# The index is fitted on a sample: of each length about PIVOTS_PER_ROOT * sqrt(vectors), MAX_PIVOTS at most.
PIVOTS_PER_ROOT = 2
MAX_PIVOTS = 16_384
# Pivots that describe a vector, and how many of them two close vectors share.
NEAREST = 12
SHARED = 4
TILE = 512


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    similar = vectors @ pivots.T
    count = min(NEAREST, len(pivots))
    near = np.argpartition(-similar, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, axis=1), axis=1, kind="stable"), axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def linked_pairs(pivot: int, described: np.ndarray, tiles: np.ndarray | None, vectors: np.ndarray, least: float) -> np.ndarray:
    """The pairs (as a matrix of flags) that this list is to link: enough shared pivots, none before this one."""
    size = len(described)
    shared = np.zeros((size, size), np.uint8)
    earlier = np.zeros((size, size), bool)
    flat = described.ravel()
    order = np.argsort(flat, kind="stable")
    numbers, starts = np.unique(flat[order], return_index=True)
    for number, members in zip(numbers, np.split(order // described.shape[1], starts[1:])):
        if len(members) > 1:
            cells = np.ix_(members, members)
            shared[cells] += 1
            if number < pivot:
                earlier[cells] = True
    wanted = (shared >= min(SHARED, described.shape[1])) & ~earlier
    if tiles is not None:  # pairs within a tile are for the tile's own block
        wanted &= tiles[:, None] != tiles[None, :]
    np.fill_diagonal(wanted, False)
    return wanted & (vectors @ vectors.T >= least)


def _matrix(values: pa.Array, rows: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def fit_pivots(distinct: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vectors the number of its first pivot, and its pivots, from rows of ``id`` and ``vector``."""
    length = F.size("vector")
    totals = {r["length"]: r["count"] for r in distinct.groupBy(length.alias("length")).count().collect()}
    if not totals:
        return {}
    # The vectors whose hashed ids are lowest, as many of each length as it needs.
    shares = {n: min(MAX_PIVOTS, PIVOTS_PER_ROOT * math.sqrt(total)) / total for n, total in totals.items()}
    drawn = F.xxhash64("id").bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), length)
    chosen: dict[int, list] = {n: [] for n in totals}
    for vector in distinct.where(drawn < share).orderBy("id").select("vector").toPandas()["vector"]:
        chosen[len(vector)].append(vector)
    pivots, first = {}, 0
    for n, vectors in sorted(chosen.items()):
        pivots[n] = first, unit(np.array(vectors, np.float64)) if vectors else np.eye(1, n)
        first += len(pivots[n][1])
    return pivots


def near_vectors(
    rows: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per row: its id, ``n_links`` other rows linked directly, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, and a row is kept if that is its own.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components, and rows without id, have no
    links. Vectors of different lengths are never linked; each length has pivots of its own.
    """
    spark = rows.sparkSession
    scratch_root(spark)
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    pivots = spark.sparkContext.broadcast(fit_pivots(distinct))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in lengths.unique():
                own = batch.filter(pc.equal(lengths, length))
                first, references = pivots.value[length.as_py()]
                near = first + nearest_pivots(unit(_matrix(own["vector"], own.num_rows).astype(np.float64)), references)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(list(near.astype(np.int32)))], [*own.schema.names, "near"])

    kind = rows.schema["vector"].dataType.simpleString()
    described = distinct.mapInArrow(describe, f"vector {kind}, id bigint, copies bigint, near array<int>").checkpoint()
    entered = F.slice(F.sort_array("near"), 1, F.greatest(F.size("near") - SHARED + 1, F.lit(1)))
    listed = described.withColumn("pivot", F.explode(entered))
    tiles = listed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    placed = (
        listed.join(tiles, "pivot")
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    lists = placed.groupBy("pivot", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).agg(
        F.collect_list(F.struct("id", "copies", "tile", "near", "vector")).alias("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pivot, low, high, members in zip(*(batch[c] for c in ("pivot", "low", "high", "members"))):
                own = members.values
                ids, copies, tile = (own.field(c).to_numpy(zero_copy_only=False) for c in ("id", "copies", "tile"))
                if low.as_py() == high.as_py():
                    tile = None
                vectors = unit(_matrix(own.field("vector"), len(own)).astype(np.float64))
                linked = linked_pairs(pivot.as_py(), _matrix(own.field("near"), len(own)), tile, vectors, least_cosine)
                root = local_roots(len(own), *np.nonzero(linked))
                some = np.flatnonzero(linked.any(axis=1))
                columns = [ids[some], (linked @ copies)[some], ids[root[some]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "near"])

    links = lists.mapInArrow(compare, "id bigint, links bigint, near bigint").checkpoint()
    groups = connected_components(links, "id", "near")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    found = found.select(
        F.col("vector").alias("same"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.join(found, usable & (F.col("vector") == F.col("same")), "left")
    component = F.coalesce("component_id", "id")
    return linked.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )
