"""Groups of texts that are copies or near copies of each other.

Texts are compared as sets of two-word shingles.  Equal sets are taken together
first.  An LSH forest then finds candidates: a signature of minimum hashes is
read in several orders, each starting elsewhere, and the texts are sorted by each
order.  Neighbours there have the longest common prefixes.  Texts that agree on
the first few hashes form a region.  A small region is compared as a whole; in a
crowded one a text meets its nearest neighbours only, so the prefix they share
grows with the crowd.  Texts whose signatures are alike join a candidate group.

Every candidate group is settled on the full sets of its texts.  A very large
group is split into blocks.  Each pair of blocks then meets in a task of its own,
with only those texts that share a rare shingle with a text they may still join.

Defined results: upper-case A to Z equal lower case; a text of one word has that
word as its only shingle; null texts and texts without words are linked with
nothing, nor are rows with a null id; rows that share an id are one document; an
empty table gives an empty table; further columns are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.llm.components import components
from basketmine.llm.lookups import partitions
from basketmine.llm.text import SpanHasher, Words, free_name, mix, read_table, slices, windows
from basketmine.runtime import materialize, materialize_counted

SIMILAR_PERCENT = 80

# Two texts with a similarity of 0.8 share a region in at least one of 16 orders
# with a probability of 0.9998.
ORDERS, DEPTH = 16, 4
HASHES = ORDERS * DEPTH

# Inside a region, texts are sorted by the low bytes of so many further hashes.
FURTHER = 8

# Hashes whose low byte goes along into a region, and how many of them have to
# agree there: half, which is four standard deviations below 0.8.
MARKS, AGREEING = 32, 16

REGION_TEXTS = 500
BLOCK_TEXTS = 4000

# Up to so many texts are compared one by one, without a look at their rarest shingles.
FEW_TEXTS = 32

FREQUENCY_BITS = 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RNG = np.random.default_rng(7)
_FIRST, _SECOND = (_RNG.integers(0, 2**31, (2, HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)).astype(np.uint32)


def _shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice, the number of distinct shingles of each text, and all of them, sorted by text and value."""
    for lo, hi, data, offsets in slices(texts):
        data = _LOWER[data]
        words = Words(data, offsets)
        document, hashes = words.documents(), SpanHasher(data)(words.starts, words.ends)
        at, keys = windows(hashes, document, width)
        # Shorter texts have one shingle, the sequence of all their words.
        short = np.flatnonzero((words.counts > 0) & (words.counts < width))
        whole = np.zeros(len(short), np.uint64)
        for n in range(width - 1):
            more = words.counts[short] > n
            whole[more] = mix(whole[more] + hashes[words.first[short[more]] + n])
        owner = np.concatenate([document[at], short]).astype(np.uint64)
        found = np.unique(owner << np.uint64(48) | np.concatenate([keys, whole]) >> np.uint64(16))
        counts = np.bincount((found >> np.uint64(48)).astype(np.int64), minlength=hi - lo)
        yield counts, found & np.uint64((1 << 48) - 1)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Per document: n_shingles, a hash of the whole set, and the signature (null for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            for counts, found in _shingles(batch.column(1), width):
                full = np.flatnonzero(counts)
                heads = (np.cumsum(counts) - counts)[full]
                whole, signature = np.zeros(len(counts), np.uint64), np.zeros((len(full), HASHES), np.uint32)
                if len(full):
                    whole[full] = np.add.reduceat(mix(found), heads)
                    low = (found ^ found >> np.uint64(16)).astype(np.uint32)
                    for i in range(HASHES):
                        x = low * _FIRST[i]
                        x ^= x >> np.uint32(15)
                        x *= _SECOND[i]
                        signature[:, i] = np.minimum.reduceat(x, heads)
                signatures: list[bytes | None] = [None] * len(counts)
                for i, row in zip(full.tolist(), signature, strict=True):
                    signatures[i] = row.tobytes()
                columns = [
                    batch.column(0).slice(lo, len(counts)), pa.array(counts.astype(np.int64)),
                    pa.array(whole.view(np.int64)), pa.array(signatures, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_hash", "signature"])
                lo += len(counts)

    schema = "doc_id bigint, n_shingles bigint, set_hash bigint, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _placed(texts: DataFrame) -> DataFrame:
    """For each text (id, signature) and order: its region, its place there, and its marks."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, HASHES)
            marks = pa.array([m.tobytes() for m in (signature[:, :: HASHES // MARKS] & 0xFF).astype(np.uint8)], pa.binary())
            for order in range(ORDERS):
                region, place = np.full(len(signature), order, np.uint64), np.zeros(len(signature), np.uint64)
                for level in range(DEPTH + FURTHER):
                    hashes = signature[:, (order * DEPTH + level) % HASHES]
                    if level < DEPTH:
                        region = mix(region + hashes)
                    else:
                        place = place << np.uint64(8) | hashes & np.uint64(0xFF)
                columns = [batch.column(0), pa.array(region.view(np.int64)), pa.array(place.view(np.int64)), marks]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "region", "place", "marks"])

    return texts.select("id", "signature").mapInArrow(place, "id bigint, region bigint, place bigint, marks binary")


def _sorted_orders(texts: DataFrame, region_texts: int) -> DataFrame:
    """The rows of :func:`_placed`, sorted over all partitions.

    A region lies in one partition, unless it is crowded.  Then it may be cut
    between two neighbours, which are likely to meet in another order.
    """
    placed = _placed(texts)
    sizes = placed.groupBy(F.col("region").alias("of_region")).agg(F.count(F.lit(1)).alias("n"))
    crowded, n = materialize_counted(sizes.where(F.col("n") > region_texts).select("of_region"))
    bounds = [F.col("region")]
    if n:
        placed = placed.join(crowded, F.col("region") == F.col("of_region"), "left")
        bounds += [F.when(F.col("of_region").isNotNull(), F.col(c)) for c in ("place", "id")]
    ranges = placed.repartitionByRange(partitions(texts), *bounds)
    return ranges.select("id", "region", "place", "marks").sortWithinPartitions("region", "place", "id")


def _candidates(placed: DataFrame, region_texts: int) -> DataFrame:
    """Links (a, b with b < a) that join texts near each other in an order that may be similar."""
    step = max(1, region_texts // 2)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        region, ids = np.asarray(table["region"]), np.asarray(table["id"])
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, MARKS)
        heads = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        sizes = np.diff(np.append(heads, len(region)))
        pairs = heads[sizes == 2]
        pairs = pairs[(marks[pairs] == marks[pairs + 1]).sum(axis=1) >= AGREEING]
        a, b = [np.maximum(ids[pairs], ids[pairs + 1])], [np.minimum(ids[pairs], ids[pairs + 1])]
        for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            # A crowded region is seen through windows that overlap by half.
            for start in range(head, head + max(size - region_texts, 0) + step, step):
                window = np.arange(start, min(start + region_texts, head + size))
                window = window[np.argsort(ids[window])]
                own, n = marks[window], len(window)
                alike = np.array([(own == row).sum(axis=1) >= AGREEING for row in own])
                label = np.arange(n)
                while True:
                    least = np.where(alike, label, n).min(axis=1)
                    if (least == label).all():
                        break
                    label = least
                joined = np.flatnonzero(label < np.arange(n))
                a.append(ids[window[joined]])
                b.append(ids[window[label[joined]]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return placed.mapInArrow(join, "a bigint, b bigint")


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links (a, b with b < a) that connect the same texts.

    A text gets at most two links in each order, mostly to a few small ids that
    lead its regions.  It keeps the one to the smallest; the others are passed on
    to that leader, where they are the same for all texts of a group.
    """
    least = F.min("b").over(Window.partitionBy("a")).alias("least")
    led = links.distinct().select("a", "b", least)
    own = led.where("b = least").select("a", "b")
    return own.union(led.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _rarest(found: np.ndarray, often: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Where the rarest shingles of each text are in ``found``, text by text.

    They are so many that two texts can only be similar if they share one of them,
    as long as ``often`` orders the shingles of both alike.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((found, often, owner))
    place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[place <= (sizes - -(-percent * sizes // 100))[owner]]


def _sharing(sets: list[np.ndarray], percent: int) -> Callable[[int], np.ndarray]:
    """A function that flags the texts which share one of the rarest shingles of text i."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, value, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    at = _rarest(value, often[value], sizes, percent)
    owner, value = np.repeat(np.arange(len(sets)), sizes)[at], value[at]
    first = np.searchsorted(owner, np.arange(len(sets) + 1))
    order = np.argsort(value, kind="stable")
    holders, bounds = owner[order], np.searchsorted(value[order], np.arange(len(often) + 1))

    def sharing(i: int) -> np.ndarray:
        flags = np.zeros(len(sets), bool)
        for v in value[first[i] : first[i + 1]].tolist():
            flags[holders[bounds[v] : bounds[v + 1]]] = True
        return flags

    return sharing


def _settle(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the true links in cells of texts, as far as they join
    texts that are still apart.  Only texts of different sides are compared."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
        sets: list[np.ndarray] = []
        for counts, found in _shingles(table["text"].combine_chunks(), width):
            sets += np.split(found, np.cumsum(counts)[:-1])
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        cell, ids, labels, sides = (np.asarray(table[c]) for c in ("cell", "id", "label", "side"))
        heads = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        links = []
        for head, end in zip(heads.tolist(), [*heads[1:].tolist(), len(cell)], strict=True):
            label, side, n = labels[head:end].copy(), sides[head:end], sizes[head:end]
            sharing = None
            for i in range(1, end - head):
                # Sets of too different sizes can't be similar enough.
                apart = (label[:i] != label[i]) & (100 * np.minimum(n[:i], n[i]) >= percent * np.maximum(n[:i], n[i]))
                left = np.flatnonzero(apart & (side[:i] != side[i]))
                narrowed = False
                while len(left):
                    j, left = left[0], left[1:]
                    both = len(np.intersect1d(sets[head + i], sets[head + j], assume_unique=True))
                    if 100 * both >= percent * (n[i] + n[j] - both):
                        links.append((int(ids[head + i]), int(ids[head + j])))
                        label[label == label[i]] = label[j]
                        left = left[label[left] != label[i]]
                    elif not narrowed and len(left) > FEW_TEXTS:
                        sharing = sharing or _sharing(sets[head:end], percent)
                        left, narrowed = left[sharing(i)[left]], True
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return settle


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """About how often shingles occur in ``texts``, by their lowest bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, found in _shingles(batch.column(0), width):
                sums += np.bincount(_low_bits(found), minlength=len(sums))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=["bits", "n"])

    table = texts.select("text").mapInArrow(count, "bits bigint, n bigint").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << FREQUENCY_BITS, np.int64)
    often[np.asarray(table["bits"])] = np.asarray(table["n"])
    return often


def _low_bits(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64)


def _meetings(members: DataFrame, texts: DataFrame, width: int, percent: int, block_texts: int) -> DataFrame:
    """Rows of (cell, id, label, side, text) for texts of different parts that may be similar.

    ``members`` has id, component, label and main, which is true for one part of a
    component at most.  Each pair of blocks has a cell of its own, and a text only
    goes there if a text of another part in the other block shares one of its
    rarest shingles.
    """

    def blocks(main: bool) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.count_if(F.col("main") == F.lit(main)) / block_texts))

    sizes = members.groupBy(F.col("component").alias("of")).agg(blocks(True).alias("main_blocks"), blocks(False).alias("blocks"))
    block = F.when(F.col("main"), F.col("blocks") + F.pmod(F.xxhash64("id"), F.col("main_blocks"))).otherwise(
        F.pmod(F.xxhash64("id"), F.col("blocks"))
    )
    dealt = members.join(sizes, F.col("component") == F.col("of")).select(F.col("id").alias("of_id"), "component", "label", block.alias("block"))
    held = materialize(dealt.join(texts, F.col("of_id") == F.col("id")).select("id", "component", "label", "block", "text"))
    often = _frequencies(held, width)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            for counts, found in _shingles(batch.column(4), width):
                at = _rarest(found, often[_low_bits(found)], counts, percent)
                owner = pa.array(lo + np.repeat(np.arange(len(counts)), counts)[at])
                columns = [*(batch.column(i).take(owner) for i in range(4)), pa.array(found[at].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "label", "block", "shingle"])
                lo += len(counts)

    rare = materialize(held.mapInArrow(rarest, "id bigint, component bigint, label bigint, block bigint, shingle bigint"))
    of_block = rare.groupBy("component", "shingle", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    shared = (
        of_block.groupBy(F.col("component").alias("c"), F.col("shingle").alias("s"))
        .agg(F.collect_list(F.struct("block", "low", "high")).alias("held_in"), F.min("low").alias("least"), F.max("high").alias("most"))
        .where("least < most")
    )
    others = F.filter("held_in", lambda b: (b["low"] != F.col("label")) | (b["high"] != F.col("label")))
    visits = (
        rare.join(shared, (F.col("component") == F.col("c")) & (F.col("shingle") == F.col("s")))
        .select(F.col("id").alias("of_id"), "block", F.explode(others["block"]).alias("to"))
        .distinct()
    )
    cell = F.xxhash64("component", F.least("block", "to"), F.greatest("block", "to"))
    # Within one block, every text is a side of its own.
    side = F.when(F.col("block") == F.col("to"), F.col("id")).otherwise(F.col("block"))
    met = visits.select("of_id", "to").join(held, F.col("of_id") == F.col("id"))
    return met.select(cell.alias("cell"), "id", "label", side.alias("side"), "text")


def _confirmed(texts: DataFrame, groups: DataFrame, width: int, percent: int, block_texts: int) -> DataFrame:
    """True links that join the similar texts of each candidate group.

    ``texts`` has id and text; ``groups`` has id and component.
    """
    settle = _settle(width, percent)
    sizes = groups.groupBy(F.col("component").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    sized = groups.join(sizes, F.col("component") == F.col("of")).withColumn("blocks", F.ceil(F.col("n") / block_texts)).drop("of", "n")
    members = materialize(sized.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    cell = F.xxhash64("component", "block")
    # Small groups share a task; a block of a large one has its own.
    part = F.when(F.col("blocks") > 1, cell).otherwise(F.pmod(cell, F.lit(16 * partitions(texts))))
    placed = members.select(F.col("id").alias("of"), cell.alias("cell"), part.alias("part")).join(texts, F.col("of") == F.col("id"))
    dealt = placed.select("cell", "id", F.col("id").alias("label"), F.col("id").alias("side"), "text", "part")
    found = materialize(dealt.groupBy("part").applyInArrow(settle, "a bigint, b bigint"))
    split = members.where("blocks > 1")
    if split.isEmpty():
        return found
    # First one text of every part that has several meets the others of its kind,
    # which joins most of a group of near copies; then all parts meet.
    for leaders_only in (True, False):
        parts = components(found).withColumnRenamed("id", "in_part").withColumnRenamed("component", "part_of")
        labelled = materialize(
            split.join(parts, F.col("id") == F.col("in_part"), "left").select("id", "component", F.coalesce("part_of", "id").alias("label"))
        )
        part_sizes = labelled.groupBy("component", "label").count()
        if leaders_only:
            meeting = part_sizes.where("count > 1").select(F.col("label").alias("id"), "component", "label", F.lit(False).alias("main"))
        else:
            largest = part_sizes.groupBy(F.col("component").alias("of")).agg(F.max_by("label", F.struct("count", "label")).alias("most"))
            meeting = labelled.join(largest, F.col("component") == F.col("of")).select(
                "id", "component", "label", (F.col("label") == F.col("most")).alias("main")
            )
        cells = _meetings(meeting, texts, width, percent, block_texts)
        found = materialize(found.union(cells.groupBy("cell").applyInArrow(settle, "a bigint, b bigint")))
    return found


def near_copy_groups(
    docs: DataFrame, width: int = 2, percent: int = SIMILAR_PERCENT, region_texts: int = REGION_TEXTS, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_shingles, component_id (the
    smallest id it is linked with, over any number of links) and kept."""
    sketches = materialize(sketched(docs, width))
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = full.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    texts = materialize(sets)

    links = materialize(_candidates(_sorted_orders(texts, region_texts), region_texts))
    candidates = components(_thinned(links))

    bodies = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    groups = components(_confirmed(bodies, candidates, width, percent, block_texts))
    joined = texts.select("set_hash", "n_shingles", "id").join(groups.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left")
    of_set = joined.select(F.col("set_hash").alias("h"), F.col("n_shingles").alias("n"), F.coalesce("component", "id").alias("component"))
    linked = sketches.join(of_set, (F.col("set_hash") == F.col("h")) & (F.col("n_shingles") == F.col("n")), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return linked.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of copies and near copies of every text of ``documents``."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame, width: int = 5) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps its smallest id."""
    gone_id = free_name(docs.columns, "gone_id")
    gone = near_copy_groups(docs, width).where("not kept").select(F.col("doc_id").alias(gone_id))
    return docs.join(gone, F.col("doc_id") == F.col(gone_id), "left_anti")
