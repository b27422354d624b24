"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written as a
table before the next begins, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketmine.llm import language, near_copies, packing, passages, quality
from basketmine.llm.text import read_table
from basketmine.runtime import materialize


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of texts that come without one, and drop texts without a letter."""
    return language.name_missing_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the base rules or stand out in their language and source."""
    return quality.keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_copies.keep_one_of_each(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop texts left without words."""
    cut = passages.cut_repeated_passages(docs)
    return passages.with_lengths(cut)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", name_languages),
    ("quality", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
