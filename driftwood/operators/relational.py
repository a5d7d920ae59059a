"""Projection, predicates, aggregation and ordering building blocks.

Thin, declarative helpers over the DataFrame API: each returns a lazy frame, so Catalyst keeps
predicate pushdown, column pruning, partial aggregation and top-k planning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Select the named columns, or all of them when none are named."""
    return df.select(*cols) if cols else df.select("*")


def at_least(col: str | Column, bound) -> Column:
    """Inclusive lower bound."""
    return _col(col) >= F.lit(bound)


def equals(col: str | Column, value) -> Column:
    """Exact, case-sensitive equality."""
    return _col(col) == F.lit(value)


def not_null(*cols: str | Column) -> Column:
    """All named columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return cond


def usable_number(col: str | Column) -> Column:
    """A measure that is neither NULL nor NaN."""
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c)


def where_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Conjunction of predicates (Catalyst merges them into one pushed filter)."""
    for p in predicates:
        df = df.where(p)
    return df


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column."""
    return df.withColumn(name, F.lit(value))


def group_avg(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Unweighted mean per group; output ``avg_<col>``."""
    return df.groupBy(*keys).agg(F.avg(col).alias(alias or f"avg_{col}"))


def group_max(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Maximum per group; output ``max_<col>``."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias or f"max_{col}"))


def row_count(df: DataFrame, alias: str = "count") -> DataFrame:
    """Global row count as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key combination; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sort(df: DataFrame, by: Sequence[str | Column], descending: bool = False) -> DataFrame:
    """Global sort: ascending puts NULLs first, descending puts them last."""
    order = [(_col(c).desc_nulls_last() if descending else _col(c).asc_nulls_first()) for c in by]
    return df.orderBy(*order)


def top_k(df: DataFrame, by: str | Column, k: int = 10, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the largest ``by``; ties broken by ``tie_break`` ascending.

    Planned as ``TakeOrderedAndProject``: each partition keeps k rows, no full sort.
    """
    return df.orderBy(_col(by).desc_nulls_last(), *[_col(c).asc_nulls_first() for c in tie_break]).limit(k)


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """n rows; deterministic when ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*[_col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def fan_out(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over n partitions, to set the number of output files."""
    return df.repartition(n)
