"""Time parsing and bucketing.  Jobs run with a UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant such as ``2026-03-01T01:42:27.456Z``; null when unreadable."""
    return F.try_to_timestamp(text)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


# A scan time: date, 'T' or a space, time of day, optional 'Z'.
SCAN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"


def scan_time(text: Column) -> Column:
    """A scan log time read as UTC when it has the expected shape, else null."""
    norm = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(SCAN_TIME_PATTERN), F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss")))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
