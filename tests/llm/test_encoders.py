"""Token operators against the tokenizer libraries, on odd and ordinary texts."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from odd_texts import documents, odd_texts
from tokenizers import Tokenizer

from basketmine.llm import merges, packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END_ID] for t in texts]


def test_token_files_hold_the_library_ids(spark, tmp_path):
    texts = odd_texts() + ["twice", "twice"]
    ids = [*range(len(texts) - 1), 0]
    path = str(tmp_path / "tokens")
    tokens.write_tokens(documents(spark, texts, doc_id=ids), path, tokens.default_vocabulary())
    read = tokens.read_tokens(spark, path)
    want = sorted(zip(ids, ((t or "") for t in texts), library_ids(texts), strict=True), key=lambda r: r[:2])
    got = sorted(((r.doc_id, r.start, r.ids) for r in read.collect()), key=lambda r: r[:2])
    starts = np.cumsum([0, *(len(w[2]) for w in want)])
    assert [(g[0], g[2]) for g in got] == [(w[0], w[2]) for w in want]
    assert [g[1] for g in got] == starts[:-1].tolist()
    sums = {(r.start, r.n_tokens): r.ids_crc32 for r in tokens.token_checksums(read).collect() if r.n_tokens}
    assert sums == {(int(s), len(w[2])): zlib.crc32(np.array(w[2], "<u4")) for s, w in zip(starts[:-1], want, strict=True)}


def test_token_files_are_pruned_by_document(spark, tmp_path):
    path = str(tmp_path / "tokens")
    tokens.write_tokens(documents(spark, ["a", "b"]), path, tokens.default_vocabulary())
    plan = spark.read.orc(path).where("doc_id = 1")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,1)" in plan


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["x"]).limit(0)
    tokens.write_tokens(none, str(tmp_path / "tokens"), tokens.default_vocabulary())
    assert tokens.read_tokens(spark, str(tmp_path / "tokens")).count() == 0
    assert merges.encoded(none, f"{FOLDER}/{merges.BYTE_RANKS}").count() == 0
    assert packing.pack_documents(none).count() == 0


def test_merge_replay_equals_the_library(spark):
    path = f"{FOLDER}/{merges.BYTE_RANKS}"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=merges.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts() + ["a  b   c\n  d 　  e", "aaaaaaaaaaaaaaaaaaa", " " * 40 + "x"]
    got = {r.doc_id: r for r in merges.round_trip(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def best_fit(lengths, capacity):
    """One piece at a time, longest first, into the fullest sequence with room."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in room if g >= n]
        if fits:
            room[room.index(min(fits))] -= n
        else:
            room.append(capacity - n)
    return len(room)


@pytest.mark.parametrize("capacity", [7, 64, 100])
def test_packing_is_best_fit(spark, capacity):
    rng = np.random.default_rng(capacity)
    lengths = np.minimum(rng.geometric(3 / capacity, 900), capacity).tolist() + [3] * 2500
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id bigint, length bigint")
    rows = packing.pack(pieces, ["id"], capacity).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows.id) == list(range(len(lengths)))
    ends = rows.offset + rows.length
    first = rows.sequence_id != rows.sequence_id.shift()
    assert (rows.offset[first] == 0).all() and (rows.offset[~first] == ends.shift()[~first]).all()
    assert ends.max() <= capacity
    assert rows.sequence_id.nunique() == best_fit(lengths, capacity)


def test_packed_documents_hold_the_library_ids(spark):
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts), capacity=256).collect()
    want = library_ids(texts)
    assert len(rows) == sum(-(-len(ids) // 256) for ids in want)
    for r in rows:
        part = want[r.doc_id][r.start : r.start + r.length]
        assert r.start == r.piece * 256 and r.ids_crc32 == zlib.crc32(np.array(part, "<u4"))


def test_bad_lengths_raise(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 9)], "id bigint, length bigint"), ["id"], 8)
