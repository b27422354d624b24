"""Token ids of whole texts, stored as ORC for training readers.

Documents are range-partitioned and sorted by id, encoded, and written with one
row per document.  ORC run-length encodes the integer ids, keeps a row index
for every few thousand rows and a Bloom filter on the document ids, so a reader
takes stripes in parallel and skips those that cannot hold a wanted document.

Defined results: a null text is empty and yields the end token alone; repeated
ids stay separate rows, ordered by text; null ids come first; an empty table
gives an empty token table; further columns are left out.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketmine.llm.text import CORPUS_BYTES, Units, read_table, slices
from basketmine.runtime import work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Distinct words whose ids a worker keeps from batch to batch: those met first,
# among them nearly all frequent ones.
REMEMBERED_WORDS = 100_000

ORC_OPTIONS = {
    "compression": "lz4",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "2000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordEncoder:
    """Encodes texts word by word with a vocabulary that drops white space.

    With such a vocabulary the ids of a text are those of its words in turn, so
    each distinct word of a batch is encoded once.  Plain Latin words, without
    the full stops and commas behind them, go through the library's merge model
    a thousand at a time: the model marks the last id of every word.  All other
    words go through the library's whole pipeline.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(vocabulary)
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        tokens = self.whole.get_vocab()
        self.closes = np.zeros(max(tokens.values()) + 1, bool)
        self.closes[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        self.other = functools.lru_cache(maxsize=4096)(self._encode)
        self.plain: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        learned: dict[str, bytes] = {}
        for lo in range(0, len(words), 1000):
            part = words[lo : lo + 1000]
            ids = np.array(self.merges.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
            data = ids.tobytes()
            learned.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        return learned

    def encode(self, texts: pa.Array) -> Iterator[memoryview]:
        """The ids of each text as little-endian unsigned 32-bit bytes."""
        for _, _, data, offsets in slices(texts, CORPUS_BYTES):
            units = Units(data, offsets, lines=True)
            yield from units.join(self._words([unit.strip(" \n") for unit in units.values]))

    def _words(self, words: list[str]) -> list[bytes]:
        ids: list[bytes | None] = [None] * len(words)
        bare: dict[int, str] = {}
        for i, word in enumerate(words):
            letters = word.rstrip(".,")
            small = letters.lower()
            if small.isalpha() and letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
                bare[i] = small
            else:
                ids[i] = self.other(word)
        learned = self._learn(list(set(bare.values()).difference(self.plain)))
        for i, small in bare.items():
            tail = words[i][len(small) :]
            own = self.plain.get(small) or learned[small]
            ids[i] = own + self.other(tail) if tail else own
        self.plain.update(itertools.islice(learned.items(), max(0, REMEMBERED_WORDS - len(self.plain))))
        return ids


@functools.lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending id order."""
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [bytes(own) + end for own in encoder.encode(batch.column(1))]
            for lo in range(0, len(ids), 1000):
                own, part = ids[lo : lo + 1000], batch.slice(lo, 1000)
                counts = np.array([len(i) // 4 for i in own], np.int64)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.frombuffer(b"".join(own), np.int32))
                )
                columns = [part.column(0), pa.array(np.full(len(part), shard)), pa.array(start + ends - counts), pa.array(counts), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start += int(counts.sum())

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "doc_id bigint, shard bigint, shard_start bigint, n_tokens bigint, ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: doc_id, ``start`` (tokens of all before it), n_tokens, ids."""
    stored = spark.read.orc(path)
    before = Window.orderBy("of_shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written file.
    shards = (
        stored.groupBy(F.col("shard").alias("of_shard"))
        .agg(F.sum("n_tokens").alias("n"))
        .select("of_shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    joined = stored.join(F.broadcast(shards), F.col("shard") == F.col("of_shard"))
    return joined.select("doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by the CRC-32 of their little-endian bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, at = np.asarray(lists.values).astype("<u4", copy=False), np.asarray(lists.offsets)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of every text of ``documents`` and describe what the files hold."""
    path = work_dir(spark, "token_files")
    write_tokens(read_table(spark, tables_dir, "documents"), path, vocabulary or default_vocabulary())
    return token_checksums(read_tokens(spark, path))
