"""Naive Bayes over basket memberships, as DataFrame joins and aggregates.

Training counts how many members of each class hold each item; prediction
sums per-item log-likelihoods over a basket's items.  The model is one row per
item (bounded by the item catalogue), broadcast only after an exact count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.runtime import broadcast_if_small, materialize_counted

SMOOTHING = 1.0


def train_naive_bayes(memberships: DataFrame, labels: DataFrame, alpha: float = SMOOTHING):
    """Two-class multinomial naive Bayes.

    ``memberships``: ``basket_id, item``; ``labels``: ``basket_id, label``
    with ``label`` 1 or 0.  Returns ``(model, model_rows, log_prior_odds)``
    where ``model`` has ``item, log_odds``: the log of P(item | 1) / P(item | 0)
    with add-``alpha`` smoothing.
    """
    labelled = memberships.join(labels, "basket_id")
    per_item = labelled.groupBy("item").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("c1"),
        F.count(F.when(F.col("label") == 0, 1)).alias("c0"),
    )
    totals = per_item.agg(
        F.sum("c1").alias("t1"), F.sum("c0").alias("t0"), F.count(F.lit(1)).alias("v")
    ).first()
    t1, t0, v = (totals["t1"] or 0), (totals["t0"] or 0), (totals["v"] or 0)
    counts = labels.agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("n1"), F.count(F.when(F.col("label") == 0, 1)).alias("n0")
    ).first()
    n1, n0 = counts["n1"], counts["n0"]
    prior = math.log((n1 + alpha) / (n0 + alpha))
    model = per_item.select(
        "item",
        (
            F.log((F.col("c1") + alpha) / F.lit(t1 + alpha * v))
            - F.log((F.col("c0") + alpha) / F.lit(t0 + alpha * v))
        ).alias("log_odds"),
    )
    model, rows = materialize_counted(model)
    return model, rows, prior


def predict_naive_bayes(memberships: DataFrame, model: DataFrame, model_rows: int, prior: float) -> DataFrame:
    """``basket_id, log_odds, p1, items`` for every basket in ``memberships``;
    items unknown to the model add nothing."""
    scored = memberships.join(broadcast_if_small(model, model_rows), "item", "left").fillna(0.0, subset=["log_odds"])
    return (
        scored.groupBy("basket_id")
        .agg(F.sum("log_odds").alias("_s"), F.count(F.lit(1)).alias("items"))
        .select(
            "basket_id",
            (F.col("_s") + F.lit(prior)).alias("log_odds"),
            (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_s") + F.lit(prior))))).alias("p1"),
            "items",
        )
    )
