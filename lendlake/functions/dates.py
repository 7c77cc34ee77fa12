"""Column expressions for dates and times held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ts(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a timestamp without time zone; NULL when it does not parse.

    Parsing and the conversion back to wall-clock time use the same session zone, so the
    written time is kept as it reads.
    """
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def parse_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date; NULL when it does not parse."""
    return F.try_to_date(c, fmt)


def shift_date_key(c: Column, days: int) -> Column:
    """A ``yyyyMMdd`` text key moved by ``days`` days; NULL when the key is not a date."""
    return F.date_format(F.date_add(F.try_to_date(c, "yyyyMMdd"), days), "yyyyMMdd")


def within_lookback(c: Column, days: int, as_of) -> Column:
    """True when the date of ``c`` is on or after ``as_of`` minus ``days`` days.

    ``as_of`` is a fixed date or timestamp, never the clock, so results are reproducible.
    """
    from datetime import datetime, timedelta

    start = (as_of - timedelta(days=days))
    start = start.date() if isinstance(start, datetime) else start
    return F.to_date(c) >= F.lit(start)
