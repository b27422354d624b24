"""The first case kept current, delivery by delivery.

State lies in one folder for each set of loaded tables.  Deliveries that came since the
last run are applied together, so what is kept is read once for all of them.  They add a
part with what they brought: new viewer-film pairs, new cohort members, the kept sets with
their support, and the sets that became frequent or no longer are, day by day.  A line for
each day in the table ``applied``, written last, makes them count; a run that stopped
half-way leaves no line, and its deliveries are applied anew.  A delivery that has its
line is never read again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.times import utc_date
from basketmine.operators.baskets import cohort_users, item_support
from basketmine.operators.mining import mine_levelwise
from basketmine.operators.upkeep import after_additions, crossings, with_border
from basketmine.plans.cases import FIRST_CASE_SHARE, MALE
from basketmine.plans.resumable import input_fingerprint, path_exists
from basketmine.runtime import fraction_threshold, materialize, work_dir
from basketmine.sources import lines as L
from basketmine.sources import tables

APPLIED = "delivery date, part string, baskets bigint, min_support bigint"
CHANGES = "day date, itemset array<bigint>, k int, change string, support_before bigint, support_after bigint"


class KeptSets:
    """The stored state of the first case in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, share: float = FIRST_CASE_SHARE):
        self.spark, self.folder, self.share = spark, folder.rstrip("/"), share

    def applied(self) -> list:
        """A row for each delivery so far, in order; the loaded tables are the first, without a date."""
        path = f"{self.folder}/applied"
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema(APPLIED).parquet(path).orderBy(F.asc_nulls_first("delivery")).collect()

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{part}/{name}" for part in parts))

    def _finish(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, APPLIED).coalesce(1).write.mode("append").parquet(f"{self.folder}/applied")

    def begin(self, viewers: DataFrame, ratings: DataFrame) -> None:
        """Mine the loaded tables, and keep the border of what is frequent there."""
        part = uuid.uuid4().hex
        path = f"{self.folder}/{part}"
        ratings.where("movie_id is not null").select("user_id", "movie_id").distinct().write.parquet(f"{path}/pairs")
        cohort_users(viewers, MALE).write.parquet(f"{path}/cohort")
        held = materialize(self._memberships(self._read("pairs", [part]), self._read("cohort", [part])))
        baskets = held.select("basket_id").distinct().count()
        s = fraction_threshold(self.share, baskets)
        larger = mine_levelwise(held, s, distinct=True).where("k > 1").select("itemset", "support")
        kept = item_support(held).select(F.array("item").alias("itemset"), "support").unionByName(larger)
        kept = materialize(kept.select("itemset", F.array("support").alias("supports")))
        kept = with_border(kept, held.withColumn("since", F.lit(0)), [s])
        self._write_sets(kept, path)
        self._finish([(None, part, baskets, s)])

    @staticmethod
    def _write_sets(kept: DataFrame, path: str) -> None:
        kept.select("itemset", F.element_at("supports", -1).alias("support")).write.parquet(f"{path}/sets")

    @staticmethod
    def _memberships(pairs: DataFrame, cohort: DataFrame) -> DataFrame:
        return pairs.join(cohort, "user_id", "left_semi").select(F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item"))

    def apply(self, day: dt.date, viewer_lines: DataFrame, rating_lines: DataFrame) -> None:
        """Add the valid lines delivered on ``day``; days already applied change nothing."""
        last = self.applied()[-1]["delivery"]
        if last is None or day > last:
            self._add([day], *(lines.withColumn("since", F.lit(1)) for lines in (L.parse_viewer_lines(viewer_lines), L.parse_rating_lines(rating_lines))))

    def apply_new(self, viewer_lines: DataFrame, rating_lines: DataFrame) -> None:
        """Add the valid lines of all UTC days later than those applied, each as a delivery of its own."""
        last = self.applied()[-1]["delivery"]
        day = utc_date(F.col("delivered_at"))
        later = day.isNotNull() if last is None else day > F.lit(last)
        viewer_lines, rating_lines = viewer_lines.where(later), rating_lines.where(later)
        delivered = viewer_lines.select(day.alias("day")).unionByName(rating_lines.select(day.alias("day"))).distinct()
        days = [r["day"] for r in delivered.orderBy("day").collect()]
        if days:
            since = F.array_position(F.array(*map(F.lit, days)), day).cast("int")
            self._add(days, *(lines.withColumn("since", since) for lines in (L.parse_viewer_lines(viewer_lines), L.parse_rating_lines(rating_lines))))

    def _add(self, days: list[dt.date], viewers: DataFrame, ratings: DataFrame) -> None:
        """Add deliveries, one for each of ``days``; ``since`` is the place of a row's day among them, from 1."""
        done = self.applied()
        last, part, parts = done[-1], uuid.uuid4().hex, list(dict.fromkeys(r["part"] for r in done))
        path = f"{self.folder}/{part}"
        pairs, cohort = self._read("pairs", parts).select("user_id", "movie_id"), self._read("cohort", parts).select("user_id")
        first = F.min("since").alias("since")
        rated = ratings.where("movie_id is not null").groupBy("user_id", "movie_id").agg(first)
        rated.join(pairs, ["user_id", "movie_id"], "left_anti").write.parquet(f"{path}/pairs")
        joined = viewers.where(F.col("gender") == MALE).groupBy("user_id").agg(first)
        joined.join(cohort, "user_id", "left_anti").write.parquet(f"{path}/cohort")
        new_pairs, new_members = self._read("pairs", [part]), self._read("cohort", [part])

        # Baskets change where a member has a new pair, and where a member is new.
        before = cohort.withColumn("since", F.lit(0))
        everyone = before.unionByName(new_members).withColumnRenamed("since", "member_since")
        changing = before.join(new_pairs, "user_id", "left_semi").unionByName(new_members)
        item = F.col("user_id").alias("basket_id"), F.col("movie_id").alias("item")
        added = new_pairs.join(everyone, "user_id").select(*item, F.greatest("since", "member_since").alias("since"))
        changed = materialize(pairs.join(changing, "user_id").select(*item, "since").unionByName(added))

        begun = changed.groupBy("basket_id").agg(first).where("since > 0").groupBy("since").count()
        begun = {r["since"]: r["count"] for r in begun.collect()}
        baskets = list(accumulate((begun.get(i + 1, 0) for i in range(len(days))), initial=last["baskets"]))[1:]
        least = [fraction_threshold(self.share, n) for n in baskets]
        every_least = [last["min_support"], *least]

        kept = materialize(after_additions(self._read("sets", parts[-1:]), changed, len(days)))
        unchanged = self._memberships(pairs, cohort.join(new_pairs, "user_id", "left_anti"))
        kept = with_border(kept, unchanged.withColumn("since", F.lit(0)).unionByName(changed), every_least)
        self._write_sets(kept, path)
        found = crossings(kept, every_least).withColumn("day", F.array(*map(F.lit, days))[F.col("addition") - 1])
        found.drop("addition").write.parquet(f"{path}/changes")
        self._finish([(day, part, n, s) for day, n, s in zip(days, baskets, least)])

    def frequent(self) -> DataFrame:
        """The frequent sets after the last delivery: ``itemset, k, support``."""
        last = self.applied()[-1]
        sets = self._read("sets", [last["part"]]).where(F.col("support") >= last["min_support"])
        return sets.select("itemset", F.size("itemset").alias("k"), "support")

    def changes(self) -> DataFrame:
        """Which sets became frequent with each delivery, and which no longer were."""
        out = self.spark.createDataFrame([], CHANGES)
        # Parts of a single delivery may lack the day.
        for part, day in {r["part"]: r["delivery"] for r in self.applied()[1:]}.items():
            own = self.spark.read.schema(CHANGES).parquet(f"{self.folder}/{part}/changes")
            out = out.unionByName(own.withColumn("day", F.coalesce("day", F.lit(day))))
        return out


def movie_set_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the first case's frequent film sets changed with each UTC day of deliveries.

    Only days that the state in ``folder`` (by default one under the shared folder)
    doesn't have yet are read; its support is 30% of the baskets of the day.
    """
    loaded = [tables.table_path(tables_dir, name) for name in ("viewers", "ratings")]
    state = KeptSets(spark, folder or work_dir(spark, "movie_set_changes", key=input_fingerprint(spark, loaded)))
    if not state.applied():
        state.begin(tables.viewers(spark, tables_dir), tables.ratings(spark, tables_dir))
    state.apply_new(tables.viewer_lines(spark, tables_dir), tables.rating_lines(spark, tables_dir))
    return state.changes()
