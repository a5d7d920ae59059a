"""Lineage columns added to ingested rows: where each row came from and when it was loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_FILENAME = "source_filename"
INGESTION_TIMESTAMP = "ingestion_timestamp"
LOAD_DATE = "load_date"
LINEAGE_COLUMNS = (SOURCE_FILENAME, INGESTION_TIMESTAMP, LOAD_DATE)


def ingestion_time(clock: dt.datetime | None = None) -> Column:
    """Processing time: ``current_timestamp()`` (one value per query or micro-batch), or a fixed clock."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(clock.timestamp()))


def load_date(clock: dt.datetime | None = None) -> Column:
    """Processing date, in UTC."""
    seconds = F.unix_seconds(ingestion_time(clock))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def source_file(path_col: str = "_metadata.file_path") -> Column:
    """Full path of the file a row was read from, decoded from the URI form Spark reports."""
    return decode_file_uri(F.col(path_col))


def decode_file_uri(uri: Column) -> Column:
    """``file:/a/b%20c`` -> ``/a/b c``: strip a ``file:`` scheme and undo percent-encoding.

    A literal ``+`` is protected first, since URL decoding would otherwise read it as a space.
    """
    no_scheme = F.regexp_replace(uri, r"^file:(//)?", "")
    return F.url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))


def with_lineage(df, clock: dt.datetime | None = None, path_col: str = "_metadata.file_path"):
    """Add ``source_filename``, ``ingestion_timestamp`` and ``load_date`` to a file-backed frame."""
    return df.withColumns(
        {
            SOURCE_FILENAME: source_file(path_col),
            INGESTION_TIMESTAMP: ingestion_time(clock),
            LOAD_DATE: load_date(clock),
        }
    )
