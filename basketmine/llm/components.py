"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.runtime import materialize


def components(links: DataFrame) -> DataFrame:
    """Per id in ``links`` (a, b) the smallest id reachable from it: id, component.

    Every round takes the smallest label among the neighbours and then follows
    that label's own label, so distances shrink by half.  Rounds are written to
    the shared folder.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")))
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("id"))
            .groupBy(F.col("a").alias("of"))
            .agg(F.min("component").alias("least"))
        )
        lower = labels.join(near, F.col("id") == F.col("of")).select("id", F.col("component").alias("was"), F.least("component", "least").alias("now"))
        roots = labels.select(F.col("id").alias("root"), F.col("component").alias("of_root"))
        jumped = lower.join(roots, F.col("now") == F.col("root")).select("id", "was", F.least("now", "of_root").alias("component"))
        table = materialize(jumped)
        labels = table.select("id", "component")
        if table.where("component <> was").isEmpty():
            return labels
