"""How surprising it is that two items share as many baskets as they do.

If the baskets of one item were drawn at random, the number they share with the
other would follow the hypergeometric distribution.  All probabilities are kept as
logarithms, so they stay finite however small.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LN_10 = float(np.log(10))

# Logarithms of factorials that a task keeps at most, 8 bytes each.
LOOKED_UP = 20_000_000

# Logarithms of small factorials; larger ones follow from Stirling's series.
_SMALL = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 64)))])


def log_factorial(n: np.ndarray) -> np.ndarray:
    n = np.asarray(n, np.int64)
    x = np.maximum(n, 63).astype(float)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    large = x * np.log(x) - x + 0.5 * np.log(2 * np.pi * x) + series
    return np.where(n < 64, _SMALL[np.minimum(n, 63)], large)


@lru_cache(1)
def log_factorials(n: int):
    """:func:`log_factorial` for numbers up to ``n``, looked up where they fit in memory."""
    return log_factorial(np.arange(n + 1)).take if n <= LOOKED_UP else log_factorial


def log_choose(n: np.ndarray, k: np.ndarray, log_factorial=log_factorial) -> np.ndarray:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def log_same(n: int, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The logarithm of the chance that ``a`` and ``b`` of ``n`` baskets share exactly ``shared``."""
    known = log_factorials(n)
    return log_choose(b, shared, known) + log_choose(n - b, a - shared, known) - log_choose(np.full_like(a, n), a, known)


def log_tail(n: int, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The logarithm of the chance that ``a`` and ``b`` of ``n`` baskets share ``shared`` or more."""
    first = log_same(n, a, b, shared)
    # Each further term is the one before it times a falling ratio.
    total, term, k = np.ones(len(a)), np.ones(len(a)), shared.astype(float)
    open_rows = np.arange(len(a))
    while len(open_rows):
        at, own = k[open_rows], open_rows
        term[own] *= (a[own] - at) * (b[own] - at) / ((at + 1) * (n - a[own] - b[own] + at + 1))
        total[own] += term[own]
        k[own] += 1
        open_rows = own[term[own] > 1e-17 * total[own]]
    return np.minimum(first + np.log(total), 0.0)


def beyond_chance(n: int, bound: float):
    """Chooses the pairs that share more of ``n`` baskets than expected, with a decimal
    logarithm of the chance of at most ``bound``, for :func:`~basketmine.operators.pairs.chosen_pairs`."""

    def choose(support: np.ndarray, held: np.ndarray, other_held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, column = np.nonzero(support > held * other_held / n)
        a, b, shared = held[row, 0], other_held[0, column], support[row, column].astype(np.int64)
        # The chance to share exactly as many is the smaller one, and quicker to find.
        likely = log_same(n, a, b, shared) <= bound * LN_10 + 1e-6
        row, column, a, b, shared = (x[likely] for x in (row, column, a, b, shared))
        score = log_tail(n, a, b, shared) / LN_10
        kept = score <= bound
        return row[kept], column[kept], score[kept]

    return choose


def testable_pairs(held: DataFrame, n: int, alpha: float) -> int:
    """The smallest t >= 1 such that at most t pairs of items could reach ``alpha / t`` at all.

    ``held`` says how many items (``films``) are in how many baskets (``held``).  A pair
    does best when the rarer item is only found with the other, and better the rarer the
    other is.  So for every number of baskets, the items that it can be significant with
    follow from one search.  There are fewer such numbers than the square root of twice
    all memberships, so they fit on the driver.
    """
    rows = sorted((r["held"], r["films"]) for r in held.collect())
    counts, films = np.array(rows, np.int64).reshape(-1, 2).T
    up_to = np.append(0, np.cumsum(films))
    place = np.arange(len(counts))

    def able(t: int) -> int:
        bound = np.log(alpha / t) * (1 - 1e-12)
        low, high = place - 1, np.full(len(counts), len(counts) - 1)  # the last that can reach the bound lies in low..high
        while (low < high).any():
            middle = (low + high + 1) // 2
            reached = log_choose(counts[middle], counts) - log_choose(np.full_like(counts, n), counts) <= bound
            low, high = np.where(reached, middle, low), np.where(reached, high, middle - 1)
        own = np.where(low >= place, films * (films - 1) // 2, 0)
        others = films * np.maximum(up_to[np.maximum(low, place) + 1] - up_to[place + 1], 0)
        return int((own + others).sum())

    too_few, enough = 0, max(1, int(films.sum()) * (int(films.sum()) - 1) // 2)
    while enough - too_few > 1:
        middle = (too_few + enough) // 2
        too_few, enough = (too_few, middle) if able(middle) <= middle else (middle, enough)
    return enough
