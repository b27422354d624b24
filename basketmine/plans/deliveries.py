"""Jobs over delivered text lines: ingest, quarantine, merge, and mining that
includes the deliveries.

Writes go to ``output_dir`` (default: under the session's shared checkpoint
folder, one folder for each folder of tables); every write replaces the same named output, so a
re-run with the same deliveries leaves the same data behind.  A returned table has
files of its own, and stays readable when a later run replaces the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.times import utc_date
from basketmine.operators import baskets as B
from basketmine.operators.growth import baskets_by_day, mine_by_day
from basketmine.operators.mining import mine_levelwise
from basketmine.operators.report import report_lines, write_report
from basketmine.plans.cases import FEMALE, FIRST_CASE_SHARE, MALE, case_share, check_case, resolve_support, with_case
from basketmine.plans.resumable import finished, input_fingerprint
from basketmine.plans.variants import share_of_baskets
from basketmine.runtime import check_support, input_key, materialize, work_dir
from basketmine.sources import lines as L
from basketmine.sources import tables

EARLIEST = "1900-01-01"


def _folder(spark: SparkSession, source: str, output_dir: str | None) -> str:
    return (output_dir or work_dir(spark, "deliveries", key=input_key(source))).rstrip("/")


def _out(spark: SparkSession, tables_dir: str, output_dir: str | None, name: str) -> str:
    return f"{_folder(spark, tables_dir, output_dir)}/{name}"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_and_return(df: DataFrame, path: str) -> DataFrame:
    own = materialize(df)
    _write(own, path)
    return own


# -- ingest and quarantine ---------------------------------------------------


def ingest_rating_lines(
    spark: SparkSession, tables_dir: str, strict: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered rating lines; write the parsed rows and the quarantine.

    In strict mode any invalid line fails the job before anything is written.
    """
    raw = tables.rating_lines(spark, tables_dir)
    parsed = L.parse_rating_lines(raw, strict=strict)
    _write(L.rejected_rating_lines(raw), _out(spark, tables_dir, output_dir, "rating_lines_rejected"))
    return _write_and_return(parsed, _out(spark, tables_dir, output_dir, "rating_lines_parsed"))


def ingest_viewer_lines(
    spark: SparkSession, tables_dir: str, strict: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered viewer lines; write the parsed rows and the quarantine."""
    raw = tables.viewer_lines(spark, tables_dir)
    parsed = L.parse_viewer_lines(raw, strict=strict)
    _write(L.rejected_viewer_lines(raw), _out(spark, tables_dir, output_dir, "viewer_lines_rejected"))
    return _write_and_return(parsed, _out(spark, tables_dir, output_dir, "viewer_lines_parsed"))


def rejected_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines that cannot be read, with the first reason."""
    return L.rejected_rating_lines(tables.rating_lines(spark, tables_dir))


def rejected_viewer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer lines that cannot be read, with the first reason."""
    return L.rejected_viewer_lines(tables.viewer_lines(spark, tables_dir))


# -- merges -------------------------------------------------------------------


def merge_viewers(viewers: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """One current row per viewer: the latest valid delivered line (by
    delivered_at, then line_id) wins; viewers without a line keep one of their
    table rows.  Applying it again with the same lines changes nothing."""
    attrs = ["gender", "age", "occupation", "zip"]
    delivered = parsed_lines.groupBy("user_id").agg(
        F.max_by(F.struct(*attrs), F.struct("delivered_at", "line_id")).alias("_row")
    )
    delivered = delivered.select("user_id", *[F.col(f"_row.{a}").alias(a) for a in attrs]).withColumn(
        "source", F.lit("delivery")
    )
    # one table row per viewer, chosen deterministically (least by all columns)
    kept = (
        viewers.join(delivered.select("user_id"), "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.min(F.struct(*attrs)).alias("_row"))
        .select("user_id", *[F.col(f"_row.{a}").alias(a) for a in attrs])
        .withColumn("source", F.lit("table"))
    )
    return delivered.unionByName(kept)


def merge_viewer_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert delivered viewer lines into the viewer table and write it."""
    raw = tables.viewer_lines(spark, tables_dir)
    _write(L.rejected_viewer_lines(raw), _out(spark, tables_dir, output_dir, "viewer_lines_rejected"))
    merged = merge_viewers(tables.viewers(spark, tables_dir), L.parse_viewer_lines(raw))
    return _write_and_return(merged, _out(spark, tables_dir, output_dir, "viewers_merged"))


def delivered_ratings(parsed_lines: DataFrame) -> DataFrame:
    """One rating row per distinct ``(user_id, movie_id, rating, rated_at)``
    among valid lines (nulls equal), received at its earliest delivery."""
    return parsed_lines.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.min("delivered_at").alias("received_at")
    )


def merge_rating_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append each delivered rating once to a rating table, and return the table.

    The table has a partition of loaded ratings, written once, and one of
    delivered ratings, which every run replaces with those of all deliveries: lines
    sent again, further runs and runs after a stop add nothing.  When the loaded
    ratings change, a new table is begun.
    """
    raw, loaded = tables.rating_lines(spark, tables_dir), tables.ratings(spark, tables_dir)
    _write(L.rejected_rating_lines(raw), _out(spark, tables_dir, output_dir, "rating_lines_rejected"))
    version = input_fingerprint(spark, [tables.table_path(tables_dir, "ratings")])
    table = _out(spark, tables_dir, output_dir, f"ratings_merged_{version}")
    if not finished(spark, f"{table}/origin=loaded"):
        _write(loaded, f"{table}/origin=loaded")
    _write(delivered_ratings(L.parse_rating_lines(raw)).select(*loaded.columns), f"{table}/origin=delivered")
    return spark.read.parquet(table).select(*loaded.columns)


# -- mining with deliveries ---------------------------------------------------


def _mine_lines(viewer_lines: DataFrame, rating_lines: DataFrame, case: int, s: int | None, folder: str) -> DataFrame:
    """Mine a case from raw lines; write the invalid lines, the sets and the report to ``folder``."""
    cohort, by = (MALE, "user") if case == 1 else (FEMALE, "item")
    _write(L.rejected_viewer_lines(viewer_lines), f"{folder}/case{case}_viewer_lines_rejected")
    _write(L.rejected_rating_lines(rating_lines), f"{folder}/case{case}_rating_lines_rejected")
    m = materialize(B.ratings_memberships(L.parse_rating_lines(rating_lines), L.parse_viewer_lines(viewer_lines), cohort, by))
    s = resolve_support(m, s, case_share(case))
    frequent = _write_and_return(mine_levelwise(m, s, distinct=True), f"{folder}/case{case}_{s}_sets")
    write_report(report_lines(frequent), f"{folder}/case{case}_{s}")
    return frequent


def _delivery_case(spark: SparkSession, tables_dir: str, case: int, s: int | None, output_dir: str | None) -> DataFrame:
    if s is not None:
        check_support(s)
    lines = tables.viewer_lines(spark, tables_dir), tables.rating_lines(spark, tables_dir)
    return _mine_lines(*lines, case, s, _folder(spark, tables_dir, output_dir))


def movie_sets_from_deliveries(
    spark: SparkSession, tables_dir: str, s: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """The first case from raw delivered text alone: parse, quarantine, mine,
    write the sets and the report."""
    return _delivery_case(spark, tables_dir, 1, s, output_dir)


def viewer_groups_from_deliveries(
    spark: SparkSession, tables_dir: str, s: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """The second case from raw delivered text alone."""
    return _delivery_case(spark, tables_dir, 2, s, output_dir)


def run_case_from_text(
    spark: SparkSession, viewer_text: str, rating_text: str, case: int = 1, s: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Run case 1 or 2 on two ``::``-separated text files (or folders of them).

    Writes the lines that cannot be read with their reasons, the frequent sets,
    and the report ``case<case>_<s>``, replacing earlier ones; returns the sets
    with the case number.  ``s`` defaults to the case's share of the baskets.
    """
    check_case(case)
    if s is not None:
        check_support(s)
    folder = _folder(spark, f"{viewer_text}::{rating_text}", output_dir)
    return with_case(_mine_lines(L.read_lines(spark, viewer_text), L.read_lines(spark, rating_text), case, s, folder), case)


def _all_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer rows from the table and from valid lines, with the UTC date each
    became known (the earliest date for table rows)."""
    base = tables.viewers(spark, tables_dir).select(
        "user_id", "gender", F.to_date(F.lit(EARLIEST)).alias("known_on")
    )
    lines = L.parse_viewer_lines(tables.viewer_lines(spark, tables_dir)).select(
        "user_id", "gender", utc_date(F.col("delivered_at")).alias("known_on")
    )
    return base.unionByName(lines)


def _all_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(viewer, film) rows from the table and from valid lines, with the UTC
    date each became known."""
    base = tables.ratings(spark, tables_dir).select(
        "user_id", "movie_id", F.to_date(F.lit(EARLIEST)).alias("known_on")
    )
    lines = L.parse_rating_lines(tables.rating_lines(spark, tables_dir)).select(
        "user_id", "movie_id", utc_date(F.col("delivered_at")).alias("known_on")
    )
    return base.unionByName(lines).where(F.col("movie_id").isNotNull())


def movie_sets_after_delivery(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """The first case over the loaded tables plus every valid delivered line."""
    if s is not None:
        check_support(s)
    users = B.cohort_members(_all_viewers(spark, tables_dir), MALE)
    pairs = B.rated_pairs(_all_ratings(spark, tables_dir)).join(users, "user_id", "left_semi")
    m = materialize(B.key_by_user(pairs))
    return mine_levelwise(m, resolve_support(m, s, FIRST_CASE_SHARE), distinct=True)


def movie_sets_per_delivery(spark: SparkSession, tables_dir: str, share: float = FIRST_CASE_SHARE) -> DataFrame:
    """The first case as of each UTC day with a delivery, deliveries up to and
    including that day merged in; support ``ceil(share * baskets that day)``.

    Each (viewer, film) pair counts from the first day on which both the rating
    and the viewer's place in the cohort are known, so the final baskets are mined
    once for all days.
    """
    days = (
        tables.viewer_lines(spark, tables_dir)
        .select(utc_date(F.col("delivered_at")).alias("day"))
        .unionByName(tables.rating_lines(spark, tables_dir).select(utc_date(F.col("delivered_at")).alias("day")))
        .distinct()
    )
    joined_on = (
        _all_viewers(spark, tables_dir)
        .where((F.col("gender") == MALE) & F.col("known_on").isNotNull())
        .groupBy("user_id")
        .agg(F.min("known_on").alias("member_on"))
    )
    rated = _all_ratings(spark, tables_dir).where("known_on is not null")
    rated_on = rated.groupBy("user_id", "movie_id").agg(F.min("known_on").alias("rated_on"))
    m = materialize(
        rated_on.join(joined_on, "user_id").select(
            F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"), F.greatest("rated_on", "member_on").alias("since")
        )
    )
    return mine_by_day(m, baskets_by_day(m, days).select("day", share_of_baskets(share).alias("min_support")))
