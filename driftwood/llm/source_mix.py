"""Mixing sources to target weights: how often each document is taken, so that sources reach their shares.

All sources together keep their total size. A source's target is its weighted share of it, but at most
``MAX_REPEATS`` times what the source has; what that leaves over is shared among the others.

The target over the size of a source is the number of copies that each of its documents should have,
mostly a fraction. Whole copies are found by pivotal rounding: two documents meet, and one gives as much
of its fraction, measured in words, to the other as makes one of them whole. A hashed coin decides the
direction so that each document keeps its expected number of copies, and the words taken from the source
stay the same at every step. Small groups of documents are folded this way at the same time; the one
document that each leaves undecided goes up to the next level of the tree, until one is left per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.row_keys import content, with_row_keys
from driftwood.llm.text import count_words
from driftwood.operators.ranking import with_global_position
from driftwood.session import scratch_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Documents that one step of the reduction folds into one undecided document, about.
GROUP = 64


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources take the weights in code-point order, NULL last, starting again after the last weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = with_global_position(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    sources = ordered.select("source", "source_size", weight.alias("weight")).checkpoint()
    most = F.col("source_size") * float(max_repeats)
    per_weight = 0.0
    while True:  # more sources reach their limit in each round, until none is above it
        full = most <= F.col("weight") * per_weight
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        following = ((total or 0) - (taken or 0)) / open_weight if open_weight else math.inf
        if following <= per_weight or following == math.inf:
            break
        per_weight = following
    target = most if following == math.inf else F.least(most, F.col("weight") * per_weight)
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def _coin(*parts: Column) -> Column:
    """A number in [0, 1) that depends on its arguments only."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)


def _meet(seed: int, level: int):
    """One step of the fold: the open document and the next one settle which of them becomes whole."""

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        to_a = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
        to_b = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
        coin = _coin(F.lit(seed), F.lit(level), a["id"], b["id"])

        def settled(gains: Column) -> Column:
            def parts(to_a: Column, to_b: Column, upward: Column) -> Column:
                give = F.when(upward, to_a).otherwise(-to_b)
                # The side that the smaller amount filled or emptied is set to exactly 1 or 0.
                a_whole = F.when(upward, (1 - a["part"]) * a["size"] <= to_a).otherwise(a["part"] * a["size"] <= to_b)
                whole = F.when(upward == a_whole, 1).otherwise(0)
                rest = F.when(a_whole, b["part"] - give / b["size"]).otherwise(a["part"] + give / a["size"])
                done = F.struct(F.when(a_whole, a["id"]).otherwise(b["id"]).alias("id"), whole.alias("extra"))
                left = F.struct(
                    F.when(a_whole, b["id"]).otherwise(a["id"]).alias("id"),
                    F.when(a_whole, b["size"]).otherwise(a["size"]).alias("size"),
                    F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest)).alias("part"),
                )
                return F.struct(left.alias("open"), F.array_append(state["done"], done).alias("done"))

            return parts(gains["to_a"], gains["to_b"], gains["upward"])

        gains = F.struct(
            to_a.alias("to_a"), to_b.alias("to_b"), (coin * (to_a + to_b) < to_b).alias("upward")
        )
        return F.get(F.transform(F.array(gains), settled), F.lit(0))

    return step


def rounded_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """``source``, ``id`` and ``extra`` (0 or 1) from rows of ``source``, ``id``, ``size`` > 0 and ``part`` in [0, 1].

    The sum of ``size * extra`` over a source is that of ``size * part`` but for half a unit at most, as the
    last undecided unit goes to the nearer side. Reruns agree.
    """
    scratch_root(units.sparkSession)
    per_source = units.groupBy("source").agg(F.count(F.lit(1)).alias("members"))
    joined = units.alias("u").join(per_source.alias("s"), F.expr("u.source <=> s.source"))
    rows = joined.select("u.source", "u.id", "u.size", "u.part", "members").checkpoint()
    largest = rows.agg(F.max("members")).first()[0] or 0
    decided, level = None, 0
    entry = F.struct("id", "size", "part")
    empty = F.array().cast("array<struct<id:bigint,extra:int>>")
    while largest > 1 or level == 0:
        groups = F.ceil(F.col("members") / GROUP)
        folded = (
            rows.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "id"), groups))
            .groupBy("source", "group", groups.alias("members"))
            .agg(F.sort_array(F.collect_list(entry)).alias("all"))
            .select(
                "source",
                "members",
                F.aggregate(
                    F.slice("all", F.lit(2), F.size("all")),
                    F.struct(F.get("all", F.lit(0)).alias("open"), empty.alias("done")),
                    _meet(seed, level),
                ).alias("state"),
            )
            .checkpoint()
        )
        done = folded.select("source", F.inline("state.done"))
        decided = done if decided is None else decided.union(done)
        rows = folded.select("source", "state.open.*", "members")
        largest, level = math.ceil(largest / GROUP), level + 1
    last = (F.col("part") >= 0.5).cast("int")
    return decided.union(rows.select("source", "id", last.alias("extra")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Per row: ``id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``same``.

    NULL texts have size 0 and 0 copies, as have blank ones. NULL is a source of its own. Every row is decided by
    itself, also if it repeats an id or has none; ``same`` is equal for rows of equal id, source and text.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        content(id_col, F.col(source_col).isNull(), source_col, text_col).alias("same"),
    )
    rows = with_row_keys(rows, "same", "key").checkpoint()
    targets = source_targets(rows, weights, max_repeats).checkpoint()
    units = rows.where("size > 0").groupBy("source", "key").agg(F.sum("size").alias("size"))
    rate = F.col("t.target") / F.col("t.source_size")
    rated = units.alias("u").join(targets.alias("t"), F.expr("u.source <=> t.source"))
    parts = rated.select("u.source", F.col("u.key").alias("id"), "u.size", (rate - F.floor(rate)).alias("part"))
    extra = rounded_copies(parts, seed)
    taken = rows.alias("r").join(extra.alias("e"), F.expr("r.key = e.id AND r.source <=> e.source"), "left")
    taken = taken.select("r.*", "extra").alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    copies = F.when(F.col("r.size") > 0, F.floor(rate) + F.col("extra")).otherwise(0)
    return taken.select("r.id", "r.source", "r.size", "t.source_size", "t.target", copies.cast("bigint").alias("copies"), "r.same")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix_sources(docs)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns unchanged.

    Rows of equal id, source and text stand for each other: what is taken of them has the other columns of one.
    """
    taken = mix_sources(docs).where("copies > 0").select(F.col("same").alias("_same"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("_each"))
    own = docs.select(F.struct("*").alias("_doc"), content("doc_id", F.col("source").isNull(), "source", "text").alias("_same"))
    joined = own.dropDuplicates(["_same"]).join(taken, "_same")
    return joined.select("_doc", F.explode("_each")).select("_doc.*")
