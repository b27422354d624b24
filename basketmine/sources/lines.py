"""Delivered ``::``-separated text lines: parse, validate and quarantine.

A delivery line is ``UserID::Gender::Age::Occupation::Zip`` (viewers) or
``UserID::MovieID::Rating::Timestamp`` (ratings, epoch seconds).  Parsing
drops one trailing carriage return and splits on ``::`` keeping empty fields.
An id field, trimmed of spaces and tabs, must be an optional ``-`` followed by
ASCII digits within signed 64-bit range.

* A viewer line is valid with at least two fields and a valid user id.
* A rating line is valid with at least two fields and valid user and film ids;
  later fields never invalidate it (a bad star or time becomes null).

Every line lands in exactly one of the parsed table and the quarantine, which
carries the first reason the line fails.  Parsing is pure Spark SQL; in strict
mode any quarantined line fails the job instead.

:func:`read_lines` reads raw text files into the same ``line_id,
delivered_at, line`` shape, so files and tables share one parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.fields import (
    field,
    parse_epoch_seconds,
    parse_int,
    parse_long,
    split_fields,
    trim_blanks,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_USER_ID = "bad_user_id"
BAD_MOVIE_ID = "bad_movie_id"


class InvalidLinesError(ValueError):
    """Strict parsing met lines it cannot read."""


def _with_fields(lines: DataFrame) -> DataFrame:
    # Filters don't move below an explode, where they would split the line anew for every field.
    return lines.select("*", F.explode(F.array(split_fields(F.col("line")))).alias("_f"))


def _id(n: int) -> Column:
    return parse_long(trim_blanks(field(F.col("_f"), n)))


def _rating_reason() -> Column:
    return (
        F.when(F.size("_f") < 2, F.lit(TOO_FEW_FIELDS))
        .when(_id(1).isNull(), F.lit(BAD_USER_ID))
        .when(_id(2).isNull(), F.lit(BAD_MOVIE_ID))
    )


def _viewer_reason() -> Column:
    return F.when(F.size("_f") < 2, F.lit(TOO_FEW_FIELDS)).when(_id(1).isNull(), F.lit(BAD_USER_ID))


def _check_strict(rejected: DataFrame, strict: bool) -> None:
    if strict:
        bad = rejected.limit(1).collect()
        if bad:
            raise InvalidLinesError(f"invalid line {bad[0]['line_id']}: {bad[0]['reason']}")


def parse_rating_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid rating lines as ``line_id, delivered_at, user_id, movie_id, rating, rated_at``."""
    f = _with_fields(lines)
    if strict:
        _check_strict(rejected_rating_lines(lines), True)
    return f.where(_rating_reason().isNull()).select(
        "line_id",
        "delivered_at",
        _id(1).alias("user_id"),
        _id(2).alias("movie_id"),
        parse_int(trim_blanks(field(F.col("_f"), 3))).alias("rating"),
        parse_epoch_seconds(trim_blanks(field(F.col("_f"), 4))).alias("rated_at"),
    )


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Invalid rating lines, unchanged, with the first reason they fail."""
    f = _with_fields(lines).withColumn("reason", _rating_reason())
    return f.where(F.col("reason").isNotNull()).select("line_id", "delivered_at", "line", "reason")


def parse_viewer_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid viewer lines as ``line_id, delivered_at, user_id, gender, age,
    occupation, zip``; gender is kept exactly as split."""
    f = _with_fields(lines)
    if strict:
        _check_strict(rejected_viewer_lines(lines), True)
    return f.where(_viewer_reason().isNull()).select(
        "line_id",
        "delivered_at",
        _id(1).alias("user_id"),
        field(F.col("_f"), 2).alias("gender"),
        parse_int(trim_blanks(field(F.col("_f"), 3))).alias("age"),
        parse_int(trim_blanks(field(F.col("_f"), 4))).alias("occupation"),
        trim_blanks(field(F.col("_f"), 5)).alias("zip"),
    )


def rejected_viewer_lines(lines: DataFrame) -> DataFrame:
    """Invalid viewer lines, unchanged, with the first reason they fail."""
    f = _with_fields(lines).withColumn("reason", _viewer_reason())
    return f.where(F.col("reason").isNotNull()).select("line_id", "delivered_at", "line", "reason")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``line_id, delivered_at, line``.

    ``line_id`` is unique within one read (partition index and row number, no
    global sort); ``delivered_at`` is the file's modification time.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("line"),
    )
