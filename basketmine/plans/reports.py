"""Reports over the frequent sets, and the project's entry point ``run_case``.

The frequent-set table is the main output and can go to any Spark writer.  The
text report puts every set of one size on one line; it suits small results (a
line holds a whole level).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.operators.baskets import item_support
from basketmine.operators.mining import mine_levelwise, pair_support
from basketmine.operators.report import group_by_size, ordered_itemsets, report_lines, write_report
from basketmine.plans.cases import (
    FIRST_CASE_SHARE,
    case_memberships,
    case_share,
    check_case,
    frequent_movie_sets,
    frequent_viewer_groups,
    movie_memberships,
    resolve_support,
    with_case,
)
from basketmine.runtime import check_positive, check_support, input_key, materialize, materialize_counted, work_dir


def ordered_movie_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """The first case's sets with their position in report order."""
    return ordered_itemsets(frequent_movie_sets(spark, tables_dir, s))


def movie_sets_by_size(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """One ordered list of the first case's sets per size."""
    return group_by_size(frequent_movie_sets(spark, tables_dir, s)).select(
        F.col("k").cast("int").alias("k"), "itemsets", F.col("sets").cast("bigint").alias("sets")
    )


def report_path(output_dir: str, case: int, s: int) -> str:
    return f"{output_dir.rstrip('/')}/case{case}_{s}"


def _default_output(spark: SparkSession, tables_dir: str) -> str:
    """One folder for each folder of tables, replaced by the next run over it."""
    return work_dir(spark, "reports", key=input_key(tables_dir))


def _report(spark, tables_dir, frequent: DataFrame, case: int, s: int, output_dir: str | None) -> DataFrame:
    frequent = materialize(frequent)
    lines = materialize(report_lines(frequent))
    write_report(lines, report_path(output_dir or _default_output(spark, tables_dir), case, s))
    return lines


def movie_sets_report(
    spark: SparkSession, tables_dir: str, s: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """First-case text report: ``k, line``; also written as ``case1_<s>``."""
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    s = resolve_support(m, s, FIRST_CASE_SHARE)
    return _report(spark, tables_dir, mine_levelwise(m, s, distinct=True), 1, s, output_dir)


def viewer_groups_report(
    spark: SparkSession, tables_dir: str, s: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Second-case text report: ``k, line``; also written as ``case2_<s>``."""
    if s is not None:
        check_support(s)
    m = materialize(case_memberships(spark, tables_dir, 2))
    s = resolve_support(m, s, case_share(2))
    return _report(spark, tables_dir, mine_levelwise(m, s, distinct=True), 2, s, output_dir)


def run_case(
    spark: SparkSession, tables_dir: str, case: int = 1, s: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Run case 1 or 2 at support ``s``: write the sets as a Parquet table and
    the text report ``case<case>_<s>`` under ``output_dir`` (replacing earlier
    outputs of the same name) and return the sets with the case number.

    Parameters are checked before anything is read.  ``s`` defaults to the
    case's share of the number of baskets.
    """
    check_case(case)
    if s is not None:
        check_support(s)
    m = materialize(case_memberships(spark, tables_dir, case))
    s = resolve_support(m, s, case_share(case))
    frequent, _ = materialize_counted(mine_levelwise(m, s, distinct=True))
    out = output_dir or _default_output(spark, tables_dir)
    with_case(frequent, case).write.mode("overwrite").parquet(f"{report_path(out, case, s)}_sets")
    write_report(report_lines(frequent), report_path(out, case, s))
    return spark.read.parquet(f"{report_path(out, case, s)}_sets")


def top_movie_pairs(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` film pairs most often rated together by male viewers.

    The pairs among the most held films come first: the support of the ``n``-th
    of them is one that every pair of the result reaches, and so do its films.
    Pairs are then counted once among the films that are held that often.
    """
    n = check_positive("n", n)
    order = [F.desc("support"), F.asc("first"), F.asc("second")]
    m = materialize(movie_memberships(spark, tables_dir))
    held = materialize(item_support(m))
    most_held = held.orderBy(F.desc("support"), "item").limit(2 * math.isqrt(2 * n) + 2).select("item")
    leading = pair_support(m.join(most_held, "item", "left_semi")).orderBy(F.desc("support")).limit(n)
    found, least = leading.agg(F.count(F.lit(1)), F.min("support")).first()
    if found == n:
        m = m.join(held.where(F.col("support") >= least).select("item"), "item", "left_semi")
    top = pair_support(m).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "first", "second", "support")
