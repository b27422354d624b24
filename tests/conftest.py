"""Shared fixtures: one local Spark session, the test-data folder, and a
writer for small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from basketmine.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("basketmine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="basketmine-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


TS = dt.datetime(2026, 1, 1, 12, 0, 0)


def write_tables(spark, folder: str, **rows) -> str:
    """Write small tables (lists of tuples in schema order) as Parquet; tables
    not given are written empty."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def rating(user, movie, stars=3, at=TS, received=None):
    return (user, movie, stars, at, received or at)


def viewer(user, gender, age=25, occupation=1, zip_code="00000"):
    return (user, gender, age, occupation, zip_code)


@pytest.fixture(scope="session")
def tiny(spark, tmp_path_factory) -> str:
    """Ten viewer rows and 25 ratings exercising repeats, cohorts and orphans."""
    viewers = [
        viewer(1, "M"), viewer(2, "M"), viewer(3, "M"), viewer(4, "M"), viewer(4, "M"),
        viewer(5, "F"), viewer(6, "F"), viewer(7, "M"), viewer(8, "m"), viewer(10, "F"),
    ]
    rated = {1: [2, 10, 30, 2], 2: [2, 10, 30], 3: [2, 10, 100], 4: [2, 100, 7, 7], 5: [2, 10, 30],
             6: [2, 10], 8: [7], 10: [2, 10, 30, 100], 99: [7]}
    ratings = [rating(u, m) for u, movies in rated.items() for m in movies]
    folder = str(tmp_path_factory.mktemp("tiny"))
    return write_tables(spark, folder, viewers=viewers, ratings=ratings)


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(_plain(r[c]) for c in cols) for r in df.collect())


def _plain(v):
    return tuple(v) if isinstance(v, list) else v
