from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapscope.llm.packing import default_tokenizer, fullest, pack_documents, plan_windows

TEXTS = [
    None, "", " ", "one", "The  cat\n\nsat ", "don't\tstop", "a<|endoftext|> b", "é ü　ß", "x\ny z\n", "\nfirst",
    "word " * 3000, "same text", "same text", "n0 1 22 333.", "emoji 🙂🙂 end", "z" * 5000,
]


def test_pieces_hold_every_id_once(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS length", "2 AS rank")
    got = pack_documents(docs.repartition(3), default_tokenizer(), window=64, end_id=0).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in got:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
        assert len(piece.ids) == 4 * piece.length and zlib.crc32(piece.ids) == piece.ids_crc32
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert pack_documents(empty, default_tokenizer()).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=13, max_size=13), st.integers(1, 24))
def test_fullest_is_the_best_choice(counts, room):
    counts = np.array([0, *counts[1:]])
    chosen = fullest(counts, room)
    assert all(0 < n <= counts[length] for length, n in chosen.items())
    sums = {0}
    for length, n in enumerate(counts):
        sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
    assert sum(length * n for length, n in chosen.items()) == max(sums)


def test_plan_uses_every_tail_with_little_padding():
    counts = np.random.default_rng(3).poisson(20, 1024)
    counts[0] = 0
    plan = plan_windows(counts)
    filled = defaultdict(int)
    for length in np.flatnonzero(counts):
        rows = plan[plan[:, 0] == length]
        ends = np.append(rows[1:, 1], counts[length])
        assert rows[0, 1] == 0
        for (_, first, sequence, _), end in zip(rows, ends, strict=True):
            for k in range(end - first):
                filled[sequence + k] += length
    assert max(filled.values()) <= 1024
    tokens = int((np.arange(1024) * counts).sum())
    assert sum(filled.values()) == tokens and len(filled) <= tokens / 1024 * 1.002 + 2
    assert sorted(filled) == list(range(len(filled)))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_whole_table_is_packed_tightly(spark, data_root, folder):
    from gapscope.llm.packing import packed_documents

    rows = packed_documents(spark, os.path.join(data_root, folder)).collect()
    tokens = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) * 1024 < tokens * 1.02
