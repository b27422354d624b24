"""The first case taken apart: every intermediate of both miners as a query.

Level-wise (Apriori) steps: size-3 candidates before and after pruning, and
which baskets contain them.  Two-pass (SON) steps: chunk-local sets, merged
candidates, per-chunk and global counts, and the verified sets.  A basket's
chunk is its user id modulo ``chunks``, taken non-negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators.candidates import extend_candidates, join_prefix, prune_candidates
from basketmine.operators.mining import (
    count_candidates,
    merge_candidates,
    mine_chunks,
    mine_levelwise,
    mine_two_pass,
)
from basketmine.operators.support import set_matches
from basketmine.plans.cases import FIRST_CASE_SHARE, SECOND_CASE_SHARE, movie_memberships, resolve_support, viewer_memberships
from basketmine.runtime import check_positive, check_support, materialize, materialize_counted

TWO_PASS_STEP_SHARE = 0.5
DEFAULT_CHUNKS = 4


def _memberships_and_support(spark, tables_dir, s, share):
    if s is not None:
        check_support(s)
    m = materialize(movie_memberships(spark, tables_dir))
    return m, resolve_support(m, s, share)


def _frequent_pairs_and_items(m: DataFrame, s: int):
    frequent, _ = materialize_counted(mine_levelwise(m, s, max_size=2, distinct=True))
    items = frequent.where(F.col("k") == 1).select(F.element_at("itemset", 1).alias("item"))
    pairs = frequent.where(F.col("k") == 2).select("itemset")
    return items, pairs


def candidate_triples(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Distinct 3-sets made of a frequent pair plus one frequent film.

    By definition this pairs every frequent pair with every frequent film;
    both sides are frequent-set tables, bounded by the result, not by the
    ratings.  The miners themselves use the prefix join instead.
    """
    m, s = _memberships_and_support(spark, tables_dir, s, FIRST_CASE_SHARE)
    items, pairs = _frequent_pairs_and_items(m, s)
    return extend_candidates(pairs, items)


def _pruned(m: DataFrame, s: int) -> DataFrame:
    """Triples all of whose pairs are frequent: the pairs' prefix join (an
    equi-join on the first film) pruned by the third pair.  Equal to extending
    every frequent pair by every frequent film and pruning, without the
    product."""
    _, pairs = _frequent_pairs_and_items(m, s)
    pairs, pair_rows = materialize_counted(pairs)
    joined = join_prefix(pairs, 3, frequent_rows=pair_rows)
    return prune_candidates(joined, pairs, 3, frequent_rows=pair_rows, skip_last_two=True)


def pruned_triples(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """Size-3 candidates all of whose pairs are frequent."""
    m, s = _memberships_and_support(spark, tables_dir, s, FIRST_CASE_SHARE)
    return _pruned(m, s)


def triple_containment(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """``basket_id, itemset`` for every basket holding a pruned triple."""
    m, s = _memberships_and_support(spark, tables_dir, s, FIRST_CASE_SHARE)
    return set_matches(m, _pruned(m, s))


def levelwise_movie_sets(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """The first case mined one size at a time until a size yields nothing."""
    m, s = _memberships_and_support(spark, tables_dir, s, FIRST_CASE_SHARE)
    return mine_levelwise(m, s, distinct=True)


def two_pass_movie_sets(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """The first case mined by SON: chunk-local mining, then one exact recount."""
    check_positive("chunks", chunks)
    m, s = _memberships_and_support(spark, tables_dir, s, FIRST_CASE_SHARE)
    return mine_two_pass(m, s, chunks, distinct=True)


def two_pass_viewer_groups(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """The second case mined by SON over chunks of film baskets."""
    check_positive("chunks", chunks)
    if s is not None:
        check_support(s)
    m = materialize(viewer_memberships(spark, tables_dir))
    return mine_two_pass(m, resolve_support(m, s, SECOND_CASE_SHARE), chunks, distinct=True)


def chunk_local_sets(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Pass 1: sets with ``chunks * chunk support >= s`` in each chunk."""
    check_positive("chunks", chunks)
    m, s = _memberships_and_support(spark, tables_dir, s, TWO_PASS_STEP_SHARE)
    return mine_chunks(m, s, chunks, distinct=True).select("chunk_id", "itemset", "k", "support")


def _candidates(spark, tables_dir, s, chunks):
    check_positive("chunks", chunks)
    m, s = _memberships_and_support(spark, tables_dir, s, TWO_PASS_STEP_SHARE)
    cands = materialize(merge_candidates(mine_chunks(m, s, chunks, distinct=True)))
    return m, s, cands


def chunk_candidates(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Every set frequent in at least one chunk, once."""
    _, _, cands = _candidates(spark, tables_dir, s, chunks)
    return cands.select("itemset", F.col("k").cast("int").alias("k"))


def chunk_candidate_counts(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Pass 2 per chunk: each candidate's count among the chunk's baskets."""
    m, _, cands = _candidates(spark, tables_dir, s, chunks)
    return count_candidates(m, cands, chunks=chunks).select("chunk_id", "itemset", "support")


def candidate_support(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Exact support over all baskets of every candidate, infrequent ones kept."""
    m, _, cands = _candidates(spark, tables_dir, s, chunks)
    return count_candidates(m, cands)


def verified_sets(
    spark: SparkSession, tables_dir: str, s: int | None = None, chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """Candidates whose exact support reaches ``s``: pass 1's false positives removed."""
    m, s, cands = _candidates(spark, tables_dir, s, chunks)
    return count_candidates(m, cands).where(F.col("support") >= F.lit(s))
