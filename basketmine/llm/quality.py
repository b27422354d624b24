"""Quality rules whose cutoffs follow from the corpus.

Fixed base rules drop texts that are too short or mostly repeat themselves.
The remaining texts are judged against fences around the quartiles of their
own language and source, and their repetition against its most repetitive texts.  Quartiles come from mergeable KLL sketches, built
with partial aggregation: a source that holds a third of all rows is
summarised on every executor and only sketches travel.  A source's quartiles are
averaged with those of its language, and weigh the more the more texts it has; where
the two disagree, the fences are wider for as long as neither clearly outweighs.

Defined results: a null text has no words and fails the base rules; null
languages and sources form groups of their own; repeated rows are judged
alike; an empty table gives an empty table; further columns are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.llm.text import SpanHasher, Words, covered, free_name, mix, per_document, read_table, slices, windows
from basketmine.runtime import broadcast_if_small, materialize, materialize_counted

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# The weight of a language's quartiles against a source's own, in texts of the source.
LANGUAGE_WEIGHT = 10

# How many quartile distances beyond a quartile a text may lie.
FENCE = 6.0

# Per judged ratio: its two measures, and the least distance from the quartiles
# that counts as an outlier, so that uniform groups don't reject every variation.
RATIOS = {
    "word_length": ("word_chars", "n_words", 3.0),
    "symbol_share": ("n_symbols", "n_words", 0.1),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.1),
    "repeat_share": ("n_repeat_words", "n_words", 0.25),
}

# Most texts repeat nothing, so the quartiles of these ratios are 0 and say little.
# They are judged by what the most repetitive hundredth of the texts reaches: a text
# may have three times that.  It takes more texts and a finer sketch to know it.
REPETITION = ("dup_line_share", "repeat_share")
TAIL, TAIL_FENCE = 0.99, 2.0
LANGUAGE_TAIL_WEIGHT, TAIL_SKETCH = 1000, 2000

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words, span_hash = Words(data, offsets), SpanHasher(data)
    n_docs = len(offsets) - 1
    word_chars = per_document(words.inside & ((data & 0xC0) != 0x80), offsets)
    n_symbols = per_document(_IS_SYMBOL[data], offsets)

    breaks = data == 10
    heads = np.zeros(len(data), bool)
    heads[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    heads[1:] |= breaks[:-1]
    starts = np.flatnonzero(heads)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - breaks[ends - 1]
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_doc = np.searchsorted(offsets, starts, "right") - 1
    keys = mix(span_hash(starts, ends) + line_doc.astype(np.uint64))
    repeats = np.ones(len(keys), bool)
    repeats[np.unique(keys, return_index=True)[1]] = False
    n_lines = np.bincount(line_doc, minlength=n_docs)
    n_dup_lines = np.bincount(line_doc[repeats], minlength=n_docs)

    document = words.documents()
    at, keys = windows(span_hash(words.starts, words.ends), document, REPEAT_WINDOW)
    keys = mix(keys + document[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    n_repeat_words = per_document(covered(at[twice], REPEAT_WINDOW, len(document)), words.first)
    return [words.counts, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words]


def with_measures(docs: DataFrame, text: str, name: str, drop_text: bool = False) -> DataFrame:
    """``docs`` with a struct column ``name`` of the measures of the whole text.

    Only the texts are sent to Python."""

    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure_slice(data, at) for _, _, data, at in slices(texts)]
        columns = [np.concatenate([p[i] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64) for i in range(len(MEASURES))]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    measured = F.arrow_udf(measure, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])).asNondeterministic()
    with_all = docs.withColumn(name, measured(F.col(f"`{text}`")))  # evaluated once for each row
    return with_all.drop(text) if drop_text else with_all


def base_failed(m: str) -> Column:
    return (F.col(f"`{m}`.n_words") < MIN_WORDS) | (
        100 * F.col(f"`{m}`.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"`{m}`.n_words")
    )


def _ratio(m: str, ratio: str) -> Column:
    part, whole, _ = RATIOS[ratio]
    return F.try_divide(F.col(f"`{m}`.{part}"), F.col(f"`{m}`.{whole}"))


def _sketch_size(ratio: str) -> int | None:
    return TAIL_SKETCH if ratio in REPETITION else None


def group_fences(measured: DataFrame, m: str, lang: str, source: str) -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each ratio."""
    sketches = (
        measured.where(~base_failed(m))
        .groupBy(F.col(f"`{lang}`").alias("fence_lang"), F.col(f"`{source}`").alias("fence_source"))
        .agg(F.count(F.lit(1)).alias("texts"), *(F.kll_sketch_agg_double(_ratio(m, r), _sketch_size(r)).alias(r) for r in RATIOS))
    )
    sketches = materialize(sketches)
    by_lang = sketches.groupBy(F.col("fence_lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(r, _sketch_size(r)).alias(f"lang_{r}") for r in RATIOS)
    )
    both = sketches.join(by_lang, F.col("fence_lang").eqNullSafe(F.col("of_lang")))
    fences = []
    for r, (_, _, least) in RATIOS.items():
        own = F.col("texts") / (F.col("texts") + (LANGUAGE_TAIL_WEIGHT if r in REPETITION else LANGUAGE_WEIGHT))

        def quantile(at: float, ratio: str = r, weight: Column = own) -> tuple[Column, Column]:
            """The average for the source and its language, and how much they leave open."""
            of_source, of_lang = (F.kll_sketch_get_quantile_double(c, F.lit(at)) for c in (ratio, f"lang_{ratio}"))
            return weight * of_source + (1 - weight) * of_lang, F.sqrt(weight * (1 - weight)) * F.abs(of_source - of_lang)

        if r in REPETITION:
            tail = quantile(TAIL)[0]
            high = tail + F.greatest(TAIL_FENCE * tail, F.lit(least))
            fences.append(F.struct(F.lit(0.0).alias("low"), high.alias("high")).alias(r))
            continue
        (low, open_low), (high, open_high) = quantile(0.25), quantile(0.75)
        margin = F.greatest(FENCE * (high - low), F.lit(least))
        fences.append(F.struct((low - open_low - margin).alias("low"), (high + open_high + margin).alias("high")).alias(r))
    table, rows = materialize_counted(both.select("fence_lang", "fence_source", F.struct(*fences).alias("fences")))
    return broadcast_if_small(table, rows)


def judge(measured: DataFrame, fences: DataFrame, m: str, lang: str, source: str, verdict: str) -> DataFrame:
    """Add the boolean ``verdict``: base rules passed and every ratio within its fences."""
    own = {c: free_name(measured.columns, c) for c in ("fence_lang", "fence_source", "fences")}
    within = [_ratio(m, r).between(F.col(f"{own['fences']}.{r}.low"), F.col(f"{own['fences']}.{r}.high")) for r in RATIOS]
    passed = within[0]
    for w in within[1:]:
        passed = passed & w
    joined = measured.join(
        fences.select(*(F.col(c).alias(name) for c, name in own.items())),
        F.col(f"`{lang}`").eqNullSafe(F.col(own["fence_lang"])) & F.col(f"`{source}`").eqNullSafe(F.col(own["fence_source"])),
        "left",
    )
    # A group without fences has no text that passed the base rules.
    return joined.withColumn(verdict, ~base_failed(m) & F.coalesce(passed, F.lit(False)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document its measures, whether the base rules failed, and the verdict."""
    measured = materialize(with_measures(docs.select("doc_id", "lang", "source", "text"), "text", "m", drop_text=True))
    judged = judge(measured, group_fences(measured, "m", "lang", "source"), "m", "lang", "source", "kept")
    return judged.select("doc_id", "m.*", base_failed("m").alias("base_failed"), "kept")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes; all columns stay as they are."""
    m = free_name(docs.columns, "measures")
    slim = with_measures(docs.select("lang", "source", "text"), "text", m, drop_text=True)
    fences = group_fences(slim, m, "lang", "source")
    verdict = free_name(docs.columns, "passes")
    judged = judge(with_measures(docs, "text", m), fences, m, "lang", "source", verdict)
    return judged.where(F.col(verdict)).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for every text of ``documents``."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
