"""Column-name cleaning: turn landed header names into stable, unique, table-safe names.

Rules, applied to each name in order:

1. every space, tab, newline and each of ``, ; { } ( ) = . / -`` becomes ``_``;
2. runs of ``_`` collapse to one and ``_`` is stripped from both ends;
3. an empty result becomes ``unnamed_col_<i>`` with ``i`` the zero-based position.

Case, square brackets, ``%``, ``:``, backslash and non-ASCII letters are kept. Names that are equal
ignoring case collide; the first keeps its name and later ones get ``_2``, ``_3``, ... until free.

These run on header metadata (one short list per distinct header), never on data rows; for headers
held in a table they run as a vectorised pandas UDF over the header arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters replaced by an underscore: space, tab, newline and , ; { } ( ) = . / -
UNSAFE_CHARS = r"[ ,;{}()\n\t=./-]"
_UNSAFE = re.compile(UNSAFE_CHARS)
_RUNS = re.compile(r"_{2,}")


def clean_name(name: str | None, position: int) -> str:
    """Clean one name (rules 1-3); ``position`` is its zero-based place in the header."""
    cleaned = _RUNS.sub("_", _UNSAFE.sub("_", name or "")).strip("_")
    return cleaned or f"unnamed_col_{position}"


def dedupe_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique ignoring case: later duplicates get ``_2``, ``_3``, ... until free."""
    used = {n.lower() for n in taken}
    out = []
    for name in names:
        candidate, n = name, 2
        while candidate.lower() in used:
            candidate = f"{name}_{n}"
            n += 1
        used.add(candidate.lower())
        out.append(candidate)
    return out


def clean_names(names: Sequence[str | None]) -> list[str]:
    """Clean a whole header: per-name rules, then case-insensitive de-duplication."""
    return dedupe_names(clean_name(n, i) for i, n in enumerate(names))


def blank_to_positional(names: Sequence[str | None]) -> list[str]:
    """Spark's naming of blank header cells: an empty name at position i becomes ``_c<i>``."""
    return [n if n not in (None, "") else f"_c{i}" for i, n in enumerate(names)]


def sanitize_columns(df):
    """Rename every column of ``df`` by :func:`clean_names`, in one projection."""
    return df.toDF(*clean_names(df.columns))


def _clean_header_arrays(headers):
    import pandas as pd

    return pd.Series([clean_names(blank_to_positional(list(h))) if h is not None else None for h in headers])


def cleaned_header(header: Column) -> Column:
    """Cleaned, de-duplicated names for an ``array<string>`` header (blank cells become ``_c<i>``).

    A vectorised pandas UDF: the per-name rules are tiny, the arrays arrive in Arrow batches.
    """
    from pyspark.sql.functions import pandas_udf

    udf = pandas_udf(_clean_header_arrays, "array<string>")
    return udf(header)


def header_name_rows(headers, path_col: str = "path", header_col: str = "header"):
    """One row per (file, position) with the raw name (blank -> ``_c<i>``) and the cleaned name."""
    raw = F.transform(F.col(header_col), lambda n, i: F.when(F.coalesce(n, F.lit("")) == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(n))
    with_clean = headers.select(F.col(path_col), raw.alias("_raw"), cleaned_header(F.col(header_col)).alias("_clean"))
    return with_clean.select(
        path_col,
        F.posexplode(F.arrays_zip(F.col("_raw").alias("raw_name"), F.col("_clean").alias("clean_name"))).alias("position", "_z"),
    ).select(path_col, F.col("position").cast("bigint").alias("position"), F.col("_z.raw_name").alias("raw_name"), F.col("_z.clean_name").alias("clean_name"))
