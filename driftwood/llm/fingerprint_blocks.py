"""Blocks of fingerprints that may be close, found by the pigeonhole principle.

The 64 bits are cut into parts. Two fingerprints that differ in at most ``radius`` bits agree in all but
``radius`` parts at least, so each choice of that many parts gives a key that one such pair shares: no
close pair is missed. Keys that only one fingerprint has are dropped before anything is gathered. A key
with many fingerprints is cut into tiles, and every pair of tiles is a block of its own.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64


def block_masks(radius: int, parts: int) -> list[int]:
    """Bit masks of all choices of ``parts - radius`` parts, as signed 64-bit integers."""
    if not radius < parts <= BITS:
        raise ValueError("the bits must be cut into more parts than may differ")
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    chosen = (sum(some) for some in itertools.combinations(masks, parts - radius))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]


def close_blocks(values: DataFrame, radius: int, parts: int, tile: int) -> DataFrame:
    """``members``, arrays of (fingerprint, id) in order, from rows of ``id`` and ``fingerprint``.

    Two rows within the radius are together in at least one array. An array has about twice ``tile``
    members at most.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(radius, parts))])
    keyed = values.select("id", "fingerprint", F.explode(masks).alias("m")).select(
        "id", "fingerprint", F.col("m.part").alias("part"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key")
    )
    return key_blocks(keyed, ["part", "key"], "id", ["fingerprint", "id"], tile).select("members")


def key_blocks(keyed: DataFrame, keys: list[str], id_col: str, members: list[str], tile: int) -> DataFrame:
    """The columns ``keys`` and ``members``, arrays of rows with equal keys in order.

    Two rows with equal keys are together in at least one array. Keys of one row have none.
    """
    shared = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    tiles = shared.select(*keys, F.ceil(F.col("rows") / tile).cast("int").alias("tiles"))
    placed = (
        keyed.join(tiles, keys)
        .withColumn("own", F.pmod(F.xxhash64(id_col), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    blocks = placed.groupBy(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return blocks.agg(F.sort_array(F.collect_list(F.struct(*members))).alias("members")).select(*keys, "members")
