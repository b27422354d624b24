"""Calendar fields of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC year and month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def older_than(later: Column, earlier: Column, days: int) -> Column:
    """True when ``later`` is more than ``days`` days after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) > F.lit(days * MICROS_PER_DAY)
