"""Quality rules: fixed limits on text statistics, and a decision list learned from labelled documents.

``text_counts`` measures a whole text with SQL functions. ``learn_rules`` reads the counts of labelled
documents and finds an ordered list of short conjunctions of thresholds, each of which picks out rejected
documents almost only: conditions are added while they sharpen a rule on one part of the labelled rows,
taken off again while that helps on the other part, and the rows that a finished rule covers are put aside
before the next is sought. The list becomes one Spark conditional expression, so judging the corpus is a
single pass without any shuffle.

Each array is bound to a lambda's variable before it is read by position. A column of its own would not
do: the optimizer may push a filter below it and then compute the array again for every position.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.text import split_words
from driftwood.session import scratch_root

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

# What the learned rules may test: functions of the counts.
FEATURES = {
    "words": lambda c: c["n_words"].cast("double"),
    "chars_per_word": lambda c: c["word_chars"] / F.greatest(c["n_words"], F.lit(1)),
    "symbols_per_word": lambda c: c["n_symbols"] / F.greatest(c["n_words"], F.lit(1)),
    "repeated_word_share": lambda c: c["n_repeat_words"] / F.greatest(c["n_words"], F.lit(1)),
    "repeated_lines": lambda c: c["n_dup_lines"].cast("double"),
    "capital_share": lambda c: c["n_capitals"] / F.greatest(c["word_chars"], F.lit(1)),
    "marks_per_word": lambda c: c["n_marks"] / F.greatest(c["n_words"], F.lit(1)),
}

# Thresholds tried per feature, and the labelled documents that learning reads at most.
CUTS = 32
MAX_LABELLED = 20_000
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_CONDITIONS = 3
MAX_RULES = 12


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def fits(self, counts: Column) -> Column:
        value = FEATURES[self.feature](counts)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all conditions."""

    conditions: tuple[Condition, ...]

    def fits(self, counts: Column) -> Column:
        return functools.reduce(Column.__and__, [c.fits(counts) for c in self.conditions], F.lit(True))

    def name(self) -> str:
        return " and ".join(f"{c.feature} {'>' if c.above else '<='} {c.threshold:.4g}" for c in self.conditions)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a pattern of single characters."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur more than once, from the windows' hashes in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _bind(
        placed,
        lambda all_: F.transform(
            F.filter(
                all_,
                lambda x, k: F.coalesce(F.get(all_, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(all_, k + 1)["h"] == x["h"], F.lit(False)),
            ),
            lambda x: x["i"],
        ),
    )
    return _bind(
        F.sort_array(repeated),
        lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
            F.lit(0),
            lambda total, own: total + own,
        ),
    )


def text_counts(text: Column) -> Column:
    """A struct of the counts of a whole text; NULL counts as empty.

    ``n_words`` words between ASCII white space, ``word_chars`` code points in them, ``n_symbols`` characters
    of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one, ``n_repeat_words`` words in
    three-word windows that the text has more than once, ``n_capitals`` upper-case letters and ``n_marks``
    exclamation marks.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def windows(own: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(own) - 3),
            lambda i: F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)),
        )
        return F.when(F.size(own) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))

    def repeated(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _repeated_words(hashes)).otherwise(0)

    def counts(own: Column) -> Column:
        values = (
            F.size(own),
            F.length(F.array_join(own, "")),
            _matches(text, SYMBOLS),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            _bind(windows(own), repeated),
            _matches(text, r"\p{Lu}"),
            _matches(text, "!"),
        )
        return F.struct(*[v.cast("bigint").alias(name) for name, v in zip(COUNTS, values)])

    return _bind(split_words(text), counts)


def base_failed(counts: Column) -> Column:
    """The fixed limits: too few words, or mostly words of repeated passages."""
    mostly_repeated = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    return (counts["n_words"] < MIN_WORDS) | mostly_repeated


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labelled: int = MAX_LABELLED,
    min_precision: float = MIN_PRECISION,
) -> list[Rule]:
    """Rules that pick out documents labelled ``quality`` 0 among those that pass the fixed limits.

    At most ``max_labelled`` labelled documents are read, chosen by a hash of their id. An id with
    contradicting labels counts as good. Without labelled documents of both kinds there are no rules.
    """
    scratch_root(docs.sparkSession)
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("bad")
    )
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = read.select(
        "bad",
        (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("held_out"),
        text_counts(F.col("text")).alias("counts"),
    )
    rows = rows.checkpoint().coalesce(1).where(~base_failed(F.col("counts")))  # a bounded number of short rows
    quantiles = [i / CUTS for i in range(1, CUTS)]
    cuts = rows.agg(*[F.percentile_approx(of(F.col("counts")), quantiles, 10_000).alias(f) for f, of in FEATURES.items()]).first()
    cuts = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
    bins = [F.struct(F.lit(f).alias("feature"), _bin(of(F.col("counts")), cuts[f]).alias("bin")) for f, of in FEATURES.items()]
    rows = rows.withColumn("bins", F.array(*bins)).checkpoint()
    found: list[Rule] = []
    while len(found) < MAX_RULES:
        rule = _prune(rows.where("held_out"), _grow(rows.where("NOT held_out"), cuts), min_precision)
        if rule is None:
            break
        rule = _centred(rows, rule)
        found.append(rule)
        rows = rows.where(~rule.fits(F.col("counts")))
    return found


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the thresholds lie below a value."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: value > cut))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, ...]:
    """Add the condition that gains most, until none is left to gain."""
    chosen: tuple[Condition, ...] = ()
    while len(chosen) < MAX_CONDITIONS:
        covered = rows.where(Rule(chosen).fits(F.col("counts")))
        counts = covered.select("bad", F.explode("bins").alias("at")).groupBy("at.feature", "at.bin").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
        )
        best = _best_condition(counts.collect(), cuts)  # at most one row per feature and threshold
        if best is None:
            return chosen
        chosen += (best,)
    return chosen


def _best_condition(counts: list, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain over the rows counted by feature and bin."""
    best, most = None, 1e-9
    for feature, own in cuts.items():
        bins = {r["bin"]: (r["bad"], r["good"]) for r in counts if r["feature"] == feature}
        bad, good = (sum(x[i] for x in bins.values()) for i in (0, 1))
        if not bad or not good:
            continue
        below = [0, 0]
        for i, cut in enumerate(own):
            below = [below[j] + bins.get(i, (0, 0))[j] for j in (0, 1)]
            for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p >= MIN_COVERED else 0
                if gain > most:
                    best, most = Condition(feature, above, cut), gain
    return best


def _prune(rows: DataFrame, conditions: tuple[Condition, ...], min_precision: float) -> Rule | None:
    """The shortest beginning of the conditions that does best on rows they were not grown on, if good enough."""
    rules = [Rule(conditions[: i + 1]) for i in range(len(conditions))]
    if not rules:
        return None
    fits = [r.fits(F.col("counts")) for r in rules]
    counts = rows.agg(*[F.struct(F.count_if(F.col("bad") & x).alias("bad"), F.count_if(x).alias("every")) for x in fits]).first()
    worth = {r: (2 * c["bad"] - c["every"]) / c["every"] for r, c in zip(rules, counts) if c["every"] >= MIN_COVERED}
    best = max(worth, key=worth.get, default=None)
    return best if best and (worth[best] + 1) / 2 >= min_precision else None


def _centred(rows: DataFrame, rule: Rule) -> Rule:
    """The same rule with each threshold moved half-way to the next value above it."""
    values = [FEATURES[c.feature](F.col("counts")) for c in rule.conditions]
    above = rows.agg(*[F.min(F.when(v > c.threshold, v)) for v, c in zip(values, rule.conditions)]).first()
    return Rule(
        tuple(
            c if following is None else replace(c, threshold=(c.threshold + following) / 2)
            for c, following in zip(rule.conditions, above)
        )
    )


def judged(text: Column, rules: list[Rule]) -> Column:
    """The counts of a text with ``base_failed``, ``rule`` (the first that fits, else NULL) and ``kept``."""

    def verdict(counts: Column) -> Column:
        rule = F.when(base_failed(counts), F.lit(None).cast("string"))
        for own in rules:
            rule = rule.when(own.fits(counts), F.lit(own.name()))
        return F.struct(
            *[counts[c].alias(c) for c in COUNTS],
            base_failed(counts).alias("base_failed"),
            rule.alias("rule"),
            (~base_failed(counts) & rule.isNull()).alias("kept"),
        )

    return _bind(text_counts(text), verdict)


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the counts of its text, and whether the fixed limits and the learned rules keep it."""
    verdicts = docs.select("doc_id", judged(F.col("text"), learn_rules(docs, labels)).alias("own"))
    return verdicts.select("doc_id", *[f"own.{c}" for c in (*COUNTS[:5], "base_failed", "kept", "rule", *COUNTS[5:])])


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    return docs.where(judged(docs["text"], learn_rules(docs, labels))["kept"])
