"""Column expressions over itemsets (sorted, duplicate-free arrays)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_itemset(col: Column | str) -> Column:
    """``(a,b,c)`` with ids in plain decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("("), F.array_join(F.transform(c, lambda x: x.cast("string")), ","), F.lit(")"))
