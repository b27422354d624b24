"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one to three lower-cased characters are hashed into a fixed number of
buckets.  Training counts buckets per language on the executors; the matrix of
log-probabilities (buckets x languages, a few hundred kilobytes) goes to every
task, which scores whole texts in numpy.

Defined results: a null text and one without any letter are ``und`` with
score 0; rows with a null language are scored but not learned from; with no
labelled row everything is ``und``.  Of equally likely languages the first by name
is taken; repeated rows are judged alike; very long texts are counted piece by
piece; an empty table gives an empty table; further columns stay as they are.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.llm.text import free_name, read_table

BUCKET_BITS = 14
ORDERS = (1, 2, 3)

# Labelled texts the model is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 20_000

UNKNOWN = "und"
CHUNK_CHARS = 1 << 19


@dataclasses.dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Lower-cased texts, as many at a time as have CHUNK_CHARS characters; a longer one alone."""
    chunk, size = [], 0
    for text in texts:
        lower = (text or "").lower()
        if chunk and size + len(lower) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(lower)
        size += len(lower)
    if chunk:
        yield chunk


def _grams(texts: list[str]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Start of each text in the joined characters, and the bucket of every n-gram per order."""
    gap = "\0" * max(ORDERS)
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts[:-1])])
    chars = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)

    def buckets() -> Iterator[np.ndarray]:
        for n in ORDERS:
            key = np.full(len(chars) - n + 1, n, np.uint64)
            for j in range(n):
                key = key * np.uint64(0x1FFFFF) + chars[j : len(chars) - n + 1 + j]
            yield ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    return starts, buckets()


def _bucket_counts(texts: list[str]) -> np.ndarray:
    """How many n-grams of all ``texts`` fall in each bucket."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    if len(texts) == 1 and len(texts[0]) > CHUNK_CHARS:
        for lo in range(0, len(texts[0]), CHUNK_CHARS):
            piece = texts[0][lo : lo + CHUNK_CHARS + max(ORDERS) - 1]
            more = lo + CHUNK_CHARS < len(texts[0])  # n-grams that begin in the next piece are counted there
            for buckets in _grams([piece])[1]:
                counts += np.bincount(buckets[: CHUNK_CHARS if more else None], minlength=len(counts))
        return counts
    for buckets in _grams(texts)[1]:
        counts += np.bincount(buckets, minlength=len(counts))
    return counts


def train(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang), or on a sample of about ``max_texts`` rows."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    total = known.select("doc_id").count()
    if total > max_texts:
        share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_texts / total)
        known = known.where(share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(2).to_pylist(), dtype=object)
            texts = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                own = texts[langs == lang]
                sums = seen.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                texts_of[lang] = texts_of.get(lang, 0) + len(own)
                for chunk in _chunks(own):
                    sums += _bucket_counts(chunk)
        for lang, sums in seen.items():
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * (len(at) + 1), "bucket": pa.array(np.append(at, -1)), "n": pa.array(np.append(sums[at], texts_of[lang]))}
            )

    counted = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    place = {lang: i for i, lang in enumerate(languages)}
    counts, texts = np.ones((1 << BUCKET_BITS, len(languages))), np.zeros(len(languages))
    for lang, bucket, n in zip(table["lang"], table["bucket"], table["n"], strict=True):
        if bucket < 0:
            texts[place[lang]] = n
        else:
            counts[bucket, place[lang]] += n
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())), np.log(counts / counts.sum(axis=0)))


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _score(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    sums = []
    for chunk in _chunks(text.as_py() for text in column):
        if len(chunk) == 1:
            sums.append((model.log_prior + _bucket_counts(chunk) @ model.log_prob)[None, :])
            continue
        starts, grams = _grams(chunk)
        total = np.tile(model.log_prior, (len(chunk), 1))
        for buckets in grams:
            total += np.add.reduceat(model.log_prob[buckets], starts, axis=0)
        sums.append(total)
    total = np.concatenate(sums)
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    letters = np.array([_has_letter(text.as_py()) for text in column])
    return [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)], np.where(letters, score, 0.0)


def with_language(docs: DataFrame, model: LanguageModel, text: str, lang: str, score: str, drop_text: bool = False) -> DataFrame:
    """``docs`` with the predicted language and the model's probability for it.

    Only the texts are sent to Python."""

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if len(texts) and model.languages:
            langs, scores = _score(texts, model)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    named = free_name(docs.columns, "named")
    predicted = F.arrow_udf(predict, "lang string, score double").asNondeterministic()  # evaluated once for each row
    kept = [F.col(f"`{c}`") for c in docs.columns if not (drop_text and c == text)]
    with_both = docs.withColumn(named, predicted(F.col(f"`{text}`")))
    return with_both.select(*kept, F.col(f"{named}.lang").alias(lang), F.col(f"{named}.score").alias(score))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""

    def has_letter(texts: pa.Array) -> pa.Array:
        return pa.array([_has_letter(text.as_py()) for text in texts], pa.bool_())

    return docs.where(F.arrow_udf(has_letter, "boolean")("text"))


def name_missing_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with the predicted language
    where ``lang`` is null.  Without labelled rows to learn from it stays null."""
    model = train(docs.where(~held_out()))
    if not model.languages:
        return with_letters(docs)
    lang, score = free_name(docs.columns, "lang_pred"), free_name(docs.columns, "lang_score")
    named = with_language(docs, model, "text", lang, score).where(F.col(lang) != UNKNOWN)
    return named.select(*(F.coalesce("lang", lang).alias(c) if c == "lang" else F.col(f"`{c}`") for c in docs.columns))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every text of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    slim = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(slim, train(docs.where(~held_out())), "text", "lang_pred", "score", drop_text=True)
