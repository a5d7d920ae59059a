"""Words of a text, as SQL functions: runs of anything but the six ASCII white-space characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words in order; none for a text that is NULL, empty or blank."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")
