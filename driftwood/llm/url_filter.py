"""Filtering URLs: host and path rules first, a character language model for the rest.

URLs that a rule accepts or rejects are the examples. For each side a variable-order Markov model gives the
probability of every next character after up to ``ORDER`` earlier ones; longer contexts count as far as they
were seen, and shorter ones fill in. A URL's score is the difference of its two log-likelihoods per
character. The threshold is the one that errs least on examples the models were not trained on.

Every context and every string of a context and its next character is counted exactly, in tables that grow
with the examples. A character's likelihood depends on the ``ORDER`` + 1 characters that end with it, so it is worked
out once for each different such window, and URLs are joined to their windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.session import scratch_root

ORDER = 4
# Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0
# Scores are told apart in steps of this size when the threshold is set.
STEP = 0.02
# Log-likelihoods are added up as integers of this many to 1, so that their order changes nothing.
UNITS = 1 << 32


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, like ``example.org/en/``, that fits the host or a parent domain and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(text: Column) -> Column:
    """For each character the ORDER + 1 characters that end there; digits are read as 0."""
    padded = F.concat(F.lit("\x01" * ORDER), F.translate(text, "123456789", "0" * 9))

    def cut(chars: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.array_join(F.slice(chars, i, ORDER + 1), ""))

    return F.get(F.transform(F.array(F.split(padded, "")), cut), F.lit(0))


def _parts(window: Column) -> Column:
    """The window's contexts of 1 to ORDER characters, and those of 0 to ORDER with the character that follows."""
    contexts = [(f"context{n}", window.substr(ORDER + 1 - n, n)) for n in range(1, ORDER + 1)]
    grams = [(f"gram{n}", window.substr(ORDER + 1 - n, n + 1)) for n in range(ORDER + 1)]
    return F.array(*[F.struct(F.lit(kind).alias("kind"), part.alias("part")) for kind, part in contexts + grams])


def with_scores(texts: DataFrame) -> DataFrame:
    """``text`` and ``score``: log-likelihood per character under the accepted model less that under the rejected one.

    ``texts`` has every ``text`` once, and how many ``accepted`` and ``rejected`` examples it stands for.
    """
    texts = texts.where("text != ''").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    cut = texts.select("number", "accepted", "rejected", F.explode(_windows(F.col("text"))).alias("window"))
    sides = ("accepted", "rejected")
    seen = cut.groupBy("window").agg(*[F.sum(side).alias(side) for side in sides]).checkpoint()
    totals = seen.agg(*[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in sides]).first()
    parts = seen.select("window", *sides, F.inline(_parts(F.col("window"))))
    counts = parts.groupBy("kind", "part").agg(*[F.sum(side).alias(side) for side in sides]).where("accepted + rejected > 0")
    kinds = [f"context{n}" for n in range(1, ORDER + 1)] + [f"gram{n}" for n in range(ORDER + 1)]
    found = parts.select("window", "kind", "part").join(counts, ["kind", "part"], "left").groupBy("window").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col(side))), F.lit(0)).alias(f"{side}_{k}") for k in kinds for side in sides]
    )
    for side in sides:
        found = found.withColumn(side, F.lit(1 / 256))
        for n in range(ORDER + 1):
            context = F.col(f"{side}_context{n}") if n else F.lit(totals[side])
            found = found.withColumn(side, (F.col(f"{side}_gram{n}") + SMOOTHING * F.col(side)) / (context + SMOOTHING))
    likely = found.select("window", F.round((F.log("accepted") - F.log("rejected")) * UNITS).cast("bigint").alias("likely"))
    scores = cut.select("number", "window").join(likely, "window").groupBy("number").agg(F.sum("likely").alias("likely"))
    return texts.join(scores, "number").select("text", (F.col("likely") / UNITS / F.length("text")).alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The least score to accept, with the fewest errors on examples; 0 without examples of both sides."""
    bins = scored.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    counts = sorted(bins.collect())  # one row per step of the score
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return 0.0
    # Errors weigh as if both sides had equally many examples.
    best, fewest, lost, passed = 0.0, 2.0, 0, bad
    for row in counts:
        if (errors := lost / good + passed / bad) < fewest:
            best, fewest = row["bin"] * STEP, errors
        lost, passed = lost + row["good"], passed - row["bad"]
    return best


def filter_urls(
    pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Per row: its id, ``host``, ``path``, the ``rule`` that decided if any, ``verdict`` and ``score``.

    A NULL URL or one without ``://`` has an empty host and path. With examples of one side only, URLs
    without a rule are accepted.
    """
    scratch_root(pages.sparkSession)
    parsed = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rows = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allowed, *blocked]))
    # The top-level domain stays out: rules name it, and the models would learn little else.
    rows = rows.withColumn("text", F.concat(F.regexp_replace("host", r"\.[^.]*$", ""), "path"))
    ruled = F.col("rule").isin(*allowed)
    held_out = F.pmod(F.xxhash64("host"), F.lit(5)) == 0  # whole hosts, as new URLs bring new hosts
    rows = rows.withColumn("accepted", F.when(F.col("rule").isNotNull(), ruled)).withColumn("held_out", held_out)
    texts = rows.groupBy("text").agg(
        F.count_if(F.col("accepted") & ~F.col("held_out")).alias("accepted"),
        F.count_if(~F.col("accepted") & ~F.col("held_out")).alias("rejected"),
    )
    texts = texts.checkpoint()
    scored = rows.join(with_scores(texts), "text", "left").withColumn("score", F.coalesce("score", F.lit(0.0))).checkpoint()
    least = _threshold(scored.where("held_out AND accepted IS NOT NULL"))
    examples = texts.where("text != ''").agg(F.sum("accepted"), F.sum("rejected")).first()
    one_sided = not all(examples)
    accepted = F.coalesce("accepted", F.lit(one_sided) | (F.col("score") >= least))
    return scored.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.when(accepted, "allow").otherwise("block").alias("verdict"), "score"
    )
