"""Column expressions that read fields of ``::``-separated text lines.

All checks are built-in Spark SQL expressions, so parsing stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 1900-01-01T00:00:00Z and of 2100-12-31T23:59:59Z: the range
# of times a delivered rating may name.
EPOCH_1900 = -2208988800
EPOCH_2100_END = 4133980799

_INTEGER = r"^-?[0-9]+\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop exactly one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split on ``::`` keeping empty fields, after one trailing CR is removed."""
    return F.split(strip_carriage_return(line), "::", -1)


def field(fields: Column, n: int) -> Column:
    """Field ``n`` (1-based), null when the line has fewer fields."""
    return F.get(fields, n - 1)


def trim_blanks(c: Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.trim(c, F.lit(" \t"))


def parse_long(c: Column) -> Column:
    """An optional '-' then ASCII digits within signed 64-bit range, else null.

    ``c`` should already be trimmed.
    """
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def parse_int(c: Column) -> Column:
    """An optional '-' then ASCII digits within signed 32-bit range, else null."""
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def parse_epoch_seconds(c: Column) -> Column:
    """Whole epoch seconds naming a time in years 1900 to 2100, as a timestamp."""
    v = parse_long(c)
    return F.when(v.between(EPOCH_1900, EPOCH_2100_END), F.timestamp_seconds(v))
