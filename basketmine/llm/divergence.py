"""How far the sources of a language differ in the words they use.

A first pass counts, for every language, the documents that hold each term; terms in
few documents go.  The others get places in shards, each with a minimal perfect hash
of its terms.  The most frequent terms, up to a fixed number, are sent to all tasks:
the second pass finds their places there and counts them in one dense array for each
language and source.  Rarer terms are counted by their text, and find their places in
a join.  Sources are then compared shard by shard, in whole numbers throughout.

The share of a term among n of a source's N kept terms is taken as
``1 + floor(10**9 * (n + 1) / (N + V))`` with V terms kept in the language; the
divergence of a share p from q is ``floor((p - q)**2 / q)``, summed over all terms.

Defined results: null texts, languages and sources are empty strings; a source without
terms has the shares of one that lacks them all; repeated rows each count; equal
values are ranked by name; an empty table gives an empty table; further columns are
left out.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.llm.perfect_hash import PerfectHash, string_hashes
from basketmine.llm.text import Words, lowered, read_table, slices
from basketmine.runtime import broadcast_if_small, materialize, materialize_counted

MIN_DOCUMENTS, TOP_TERMS = 3, 200

# Terms of one shard, frequent terms sent to every task (about a megabyte), and counters
# a task holds before it passes their sums on.
SHARD_TERMS, FREQUENT_TERMS, COUNTERS = 1 << 14, 1 << 16, 1 << 22

# Sources of a language that are compared with as many others in one task.
BLOCK_SOURCES = 256

UNIT = 10**9
TEXT_BYTES = 8 << 20

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """Per slice of texts: its first document, the document and code of each term, and the distinct terms."""
    for lo, _, data, offsets in slices(texts, TEXT_BYTES):
        data = lowered(data)
        words = Words(data, offsets, _IN_TERM[data])
        coded = words.strings(data).dictionary_encode()
        yield lo, words.documents(), np.asarray(coded.indices, np.int64), coded.dictionary


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Which shard a term belongs to, modulo their number."""
    return (hashes >> np.uint64(33)).astype(np.int64)


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term, spread, documents, total``: terms in enough documents of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang_of, langs = np.asarray(coded.indices, np.int64), coded.dictionary
            for lo, document, code, terms in _terms(batch.column(1)):
                size = max(1, len(terms))
                held, times = np.unique(document * size + code, return_counts=True)
                key, inverse = np.unique(lang_of[lo + held // size] * size + held % size, return_inverse=True)
                columns = [
                    langs.take(pa.array(key // size)),
                    terms.take(pa.array(key % size)),
                    pa.array(_spread(string_hashes(terms))[key % size] if len(key) else key),
                    pa.array(np.bincount(inverse, minlength=len(key))),
                    pa.array(np.bincount(inverse, times, minlength=len(key)).astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "spread", "documents", "total"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, term string, spread bigint, documents bigint, total bigint")
    summed = found.groupBy("lang", "term").agg(
        F.min("spread").alias("spread"), F.sum("documents").alias("documents"), F.sum("total").alias("total")
    )
    return summed.where(F.col("documents") >= min_documents)


def _frequent_from(kept: DataFrame, most: int) -> int:
    """The least number of documents, from powers of two, that at most ``most`` terms reach."""
    classes = kept.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count().collect()
    at_least = 2**62
    for row in sorted(classes, key=lambda r: -r["power"]):
        most -= row["count"]
        if most < 0:
            break
        at_least = 2 ** row["power"]
    return at_least


def hashed_shards(kept: DataFrame, frequent: int) -> DataFrame:
    """A row for each shard of a language: its perfect hash, whose keys are the terms,
    and how often each occurs.  Terms in ``frequent`` documents or more have shards of
    their own, numbered from 0 to ``shards`` - 1."""
    sizes, rows = materialize_counted(kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards")))
    often = F.col("documents") >= frequent
    shard = F.pmod("spread", "shards") + F.when(often, 0).otherwise(F.col("shards"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("term")
        terms, own = table["term"].combine_chunks(), PerfectHash.build(table["term"].combine_chunks())
        order = own.numbers(terms, string_hashes(terms))
        totals = np.empty(len(terms), np.int64)
        totals[order] = np.asarray(table["total"])
        lang, shard, shards = (k.as_py() for k in key)
        row = {"lang": lang, "shard": shard, "shards": shards, "terms": own.keys.to_pylist(), "totals": totals.tolist()}
        return pa.Table.from_pylist([row | {"sizes": own.sizes.tolist(), "bits": own.bits.tobytes()}], schema)

    schema = pa.schema(
        [("lang", pa.string()), ("shard", pa.int64()), ("shards", pa.int64()), ("terms", pa.list_(pa.string())),
         ("totals", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary())]
    )
    return (
        kept.join(broadcast_if_small(sizes, rows), "lang").withColumn("shard", shard).select("lang", "shard", "shards", "term", "total").groupBy("lang", "shard", "shards")
        .applyInArrow(build, "lang string, shard bigint, shards bigint, terms array<string>, totals array<bigint>, sizes array<bigint>, bits binary")
    )


@dataclasses.dataclass
class FrequentTerms:
    """The shards of one language that every task has, and where each begins in its counters."""

    shards: int
    hashes: dict[int, PerfectHash]

    def __post_init__(self):
        self.numbers = sorted(self.hashes)
        lengths = [len(self.hashes[s].keys) for s in self.numbers]
        self.starts = np.cumsum([0, *lengths])

    def counters(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The counter of each term, -1 for others."""
        found, shard = np.full(len(hashes), -1), _spread(hashes) % self.shards
        for start, number in zip(self.starts.tolist(), self.numbers, strict=False):
            own = np.flatnonzero(shard == number)
            place = self.hashes[number].numbers(terms.take(pa.array(own)), hashes[own])
            found[own[place >= 0]] = start + place[place >= 0]
        return found

    def places(self, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard of each counter and its place there."""
        at = np.searchsorted(self.starts, counters, "right") - 1
        return np.array(self.numbers, np.int64)[at], counters - self.starts[at]


def _sent_terms(shards: DataFrame) -> dict[str, FrequentTerms]:
    rows = shards.where("shard < shards").toArrow().to_pylist()  # at most FREQUENT_TERMS terms
    by_lang: dict[str, FrequentTerms] = {}
    for lang in {r["lang"] for r in rows}:
        own = [r for r in rows if r["lang"] == lang]
        hashes = {
            r["shard"]: PerfectHash(np.array(r["sizes"], np.int64), np.frombuffer(r["bits"], np.uint64), pa.array(r["terms"], pa.string()))
            for r in own
        }
        by_lang[lang] = FrequentTerms(own[0]["shards"], hashes)
    return by_lang


TALLIES = "lang string, source string, shard bigint, place bigint, term string, n bigint"


def count_in_sources(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``lang, source, shard, place, n``: how often each source has each kept term, if at all."""
    sent = docs.sparkSession.sparkContext.broadcast(_sent_terms(shards))
    others = shards.where("shard >= shards").select("lang", "shard", F.posexplode("terms").alias("place", "term"))
    with_others = not others.isEmpty()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent: dict[str, FrequentTerms] = sent.value
        counters: dict[tuple[str, str], np.ndarray] = {}
        names = ["lang", "source", "shard", "place", "term", "n"]

        def tallied() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in counters.items():
                at = np.flatnonzero(counts)
                shard, place = frequent[lang].places(at)
                columns = [pa.array([lang] * len(at)), pa.array([source] * len(at)), pa.array(shard), pa.array(place)]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(at), pa.string()), pa.array(counts[at])], names=names)
            counters.clear()

        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            langs, sources = lang.dictionary.to_pylist(), source.dictionary.to_pylist()
            group_of = np.asarray(lang.indices, np.int64) * len(sources) + np.asarray(source.indices, np.int64)
            for lo, document, code, terms in _terms(batch.column(2)):
                size, hashes = max(1, len(terms)), string_hashes(terms)
                held, times = np.unique(group_of[lo + document] * size + code, return_counts=True)
                groups, firsts = np.unique(held // size, return_index=True)
                found: dict[int, np.ndarray] = {}
                for group, first, end in zip(groups.tolist(), firsts, [*firsts[1:], len(held)], strict=True):
                    own, n = held[first:end] % size, times[first:end]
                    name = langs[group // len(sources)], sources[group % len(sources)]
                    place = np.full(len(own), -1)
                    if name[0] in frequent:
                        known = frequent[name[0]]
                        if group // len(sources) not in found:
                            found[group // len(sources)] = known.counters(terms, hashes)
                        place = found[group // len(sources)][own]
                        if name not in counters:
                            counters[name] = np.zeros(known.starts[-1], np.int64)
                        counters[name][place[place >= 0]] += n[place >= 0]
                    rare = place < 0
                    if with_others and rare.any():
                        text, none = terms.take(pa.array(own[rare])), pa.nulls(int(rare.sum()), pa.int64())
                        columns = [pa.array([part] * len(text)) for part in name]
                        yield pa.RecordBatch.from_arrays([*columns, none, none, text, pa.array(n[rare])], names=names)
                if sum(map(len, counters.values())) > COUNTERS:
                    yield from tallied()
        yield from tallied()

    found = docs.select("lang", "source", "text").mapInArrow(count, TALLIES)
    tallies = materialize(found.groupBy("lang", "source", "shard", "place", "term").agg(F.sum("n").alias("n")))
    columns = ["lang", "source", "shard", "place", "n"]
    placed = tallies.where("term is null").select(*columns)
    rest = tallies.where("term is not null").drop("shard", "place").join(others, ["lang", "term"])
    return placed.unionByName(rest.select(*columns)) if with_others else placed


def _shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """``1 + floor(UNIT * (counts + 1) / (total + kept))``, in steps that fit 64 bits."""
    whole, rest, divisor = np.zeros_like(counts), counts + 1, total + kept
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // divisor
        rest %= divisor
    return whole + 1


RESULT = "lang string, source string, part string, item string, value bigint"


def _compare(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergences, over the terms of one shard, between the sources of two blocks, and
    the leading terms of each source.  Rows without a source are the whole language."""
    lang, _, low, high = (k.as_py() for k in key)
    names = groups["source"].to_pylist()
    order = sorted(range(len(names)), key=lambda i: (names[i] is not None, names[i] or ""))
    names = [names[i] for i in order]  # the language first
    totals, kept, blocks = (groups[c].to_pylist() for c in ("total", "kept", "block"))
    blocks = [blocks[i] for i in order]
    row = _rows_of(counts["source"], names)
    width = int(np.asarray(counts["place"]).max(initial=-1)) + 1
    share = np.zeros((len(names), width), np.int64)
    share[row, np.asarray(counts["place"])] = np.asarray(counts["n"])
    held = share > 0
    for i, at in enumerate(order):
        if width:
            share[i] = _shares(share[i], totals[at], kept[at])

    out: list[tuple] = []
    in_low, in_high = ([i for i in range(1, len(names)) if blocks[i] == b] for b in (low, high))
    for ones, others in {(tuple(in_low), tuple(in_high)), (tuple(in_high), tuple(in_low))}:
        theirs = share[list(others)]
        for i in ones:
            values = ((theirs - share[i]) ** 2 // np.maximum(theirs, 1)).sum(axis=1).tolist()
            out.extend((lang, names[i], "pair", names[j], v) for j, v in zip(others, values, strict=True) if j != i)
    if low == high and width:
        own = np.asarray(counts["term"].is_valid())
        text = counts["term"].filter(pa.array(own)).combine_chunks()
        terms = text.take(pa.array(np.argsort(np.asarray(counts["place"])[own])))
        by_name = np.empty(width, np.int64)
        by_name[np.asarray(pc.sort_indices(terms.cast(pa.binary())))] = np.arange(width)
        for i in in_low:
            more = np.flatnonzero(held[i] & (share[i] > share[0]))
            value = (share[i] - share[0])[more] ** 2 // share[0][more]
            best = np.lexsort((by_name[more], -value))[:TOP_TERMS]
            found = terms.take(pa.array(more[best])).to_pylist()
            out.extend((lang, names[i], "term", t, v) for t, v in zip(found, value[best].tolist(), strict=True))
    columns = list(zip(*out, strict=True)) if out else [[]] * 5
    kinds = [pa.string()] * 4 + [pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "source", "part", "item", "value"])


def _rows_of(column: pa.ChunkedArray, names: list[str | None]) -> np.ndarray:
    """The row of each value in ``names``, whose first entry is null."""
    found = column.combine_chunks().dictionary_encode()
    place = {name: i for i, name in enumerate(names)}
    rows = np.array([*(place[name] for name in found.dictionary.to_pylist()), 0], np.int64)
    return rows[np.asarray(found.indices.fill_null(len(rows) - 1), np.int64)]


def _for_block_pairs(rows: DataFrame) -> DataFrame:
    """A copy of each row for every pair of blocks, ``low`` and ``high``, that it takes part in."""
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    paired = rows.withColumn("one", F.explode(F.when(F.col("block").isNull(), every).otherwise(F.array("block"))))
    paired = paired.withColumn("other", F.explode(every)).where("block is not null or one <= other")
    return paired.withColumn("low", F.least("one", "other")).withColumn("high", F.greatest("one", "other"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per source of a language, how far it is from every other one (part ``pair``), and
    the terms that it uses more than the language does (part ``term``), ranked."""
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = materialize(kept_terms(texts, min_documents))
    shards = materialize(hashed_shards(kept, _frequent_from(kept, FREQUENT_TERMS)))
    counts = materialize(count_in_sources(texts, shards))

    # Every language is compared as well, as a group without a source.
    no_source, no_block = F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("block")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("total"))
    sources = texts.select("lang", "source").distinct()
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("blocks")
    langs, rows = materialize_counted(sources.groupBy("lang").agg(blocks).join(sizes, "lang", "left").fillna(0))
    block = F.pmod(F.xxhash64("source"), F.col("blocks")).alias("block")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = sources.join(langs.drop("total"), "lang").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    groups = materialize(groups.select("lang", "source", block, "blocks", "total", "kept"))
    every_group = groups.unionByName(langs.select("lang", no_source, no_block, "blocks", "total", "kept"))

    # A language without kept terms has one empty shard.
    asked = every_group.join(shards.select("lang", "shard"), "lang", "left").fillna(0, ["shard"])
    of_sources = counts.join(groups.select("lang", "source", "block", "blocks"), ["lang", "source"])
    of_langs = shards.select("lang", "shard", "terms", F.posexplode("totals").alias("place", "n")).join(
        broadcast_if_small(langs.select("lang", "blocks"), rows), "lang"
    )
    of_langs = of_langs.select("lang", no_source, "shard", "place", "n", no_block, "blocks", F.get("terms", "place").alias("term"))
    counted = of_sources.unionByName(of_langs, allowMissingColumns=True)

    keys = ["lang", "shard", "low", "high"]
    compared = (
        _for_block_pairs(counted).select(*keys, "source", "place", "n", "term").groupBy(*keys)
        .cogroup(_for_block_pairs(asked).select(*keys, "source", "block", "total", "kept").groupBy(*keys))
        .applyInArrow(_compare, RESULT)
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
