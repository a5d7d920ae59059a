"""Connected components of links between documents, lines or vectors.

``connected_components`` works on any number of links: in each round every node's larger neighbours are
tied to the smallest node near it, until only stars around the smallest nodes are left. Rounds are
checkpointed, so lineage stays short and a lost executor costs one round at most.

``local_roots`` does the same within one task's arrays, so that a task that finds many links in a dense
group hands on one link per member instead of all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import scratch_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    Links may come in any direction and repeatedly. NULL ends and links of a node to itself are ignored.
    """
    scratch_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    edges, state = _settle(edges)
    while True:
        both = edges.union(edges.select(F.col("near"), F.col("node")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        edges = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("root").alias("near"))
        lowest = edges.groupBy("node").agg(F.min("near").alias("root"))
        tied = edges.join(lowest, "node").where("near != root").select(F.col("near").alias("node"), F.col("root").alias("near"))
        edges, after = _settle(tied.union(lowest).distinct())
        if after == state:
            return edges.select("node", F.col("near").alias("component")).union(
                edges.select(F.col("near"), F.col("near")).distinct()
            )
        state = after


def _settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The checkpointed edges, and their number and a digest that tells whether a round changed them."""
    edges = edges.checkpoint()
    digest = F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count(F.lit(1)), digest).first())


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` members the smallest member that the pairs (left, right) connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        lower = root.copy()
        for side in (left, right):
            np.minimum.at(lower, root[side], low)
            np.minimum.at(lower, side, low)
        lower = lower[lower]
        if np.array_equal(lower, root):
            return root
        root = lower
