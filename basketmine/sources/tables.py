"""Typed reads of the film-rating tables.

Every table is one Parquet dataset under a tables folder.  Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into
the scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILMS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zip", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "films": FILMS,
    "viewers": VIEWERS,
    "ratings": RATINGS,
    "viewer_lines": LINES,
    "rating_lines": LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns in declared order).

    Declaring the schema skips inference and reads stored timestamps as UTC
    instants whatever the session time zone (timestamps written without a
    zone would otherwise be read as local wall-clock values).
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(tables_dir, name))
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewers")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def viewer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewer_lines")


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")
