from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gapscope.llm import near_duplicates
from gapscope.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, size, percent):
    """Smallest reachable id of each document, comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        size_here = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + size_here]) for i in range(len(words) - size_here + 1)} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(30, 120))
        for _ in range(rng.choice([1, 2, 9])):
            edited = list(base)
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
    texts += [None, "", " \n\t", "One", "one", "two words", "TWO\nwords", "é É", "x " * 5000, "x " * 5001, texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_matches_comparing_every_pair(spark, rows, size, percent):
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS component_id", "2 AS id")
    got = near_duplicate_groups(docs, size, percent).collect()
    expected = brute_force(rows, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_rows_and_odd_ids(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert near_duplicate_groups(empty).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id BIGINT, text STRING")
    got = sorted(map(tuple, near_duplicate_groups(odd).collect()), key=repr)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True)]


@pytest.mark.parametrize("block", [7, 2048])
def test_large_group_around_the_threshold(spark, monkeypatch, block):
    """Variants of one text, some pairs of them just similar enough and most just not."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for doc_id in range(90):
        edited = list(base)
        for at in rng.sample(range(200), rng.choice([3, 4, 5, 6])):
            edited[at] = f"own{doc_id}"
        rows.append((doc_id, " ".join(edited)))
    expected = brute_force(rows, 3, 85)
    assert 1 < len({component for _, component in expected.values()}) < 90
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_fewer_links_than_members_leave_a_block():
    """Twenty sets in a row, each like its neighbours, and twenty that are like none."""
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(20)]
    sets += [np.arange(i * 1000, i * 1000 + 100, dtype=np.uint64) for i in range(1, 21)]
    n = len(sets)
    cell = pa.table({"id": range(n), "label": range(n), "block": [0] * n, "sketch": [[0]] * n, "bands": [[5]] * n})
    cell = cell.append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
    key = tuple(pa.scalar(k) for k in (5, 0, 0))
    links = pa.Table.from_batches(near_duplicates._joining_links(64, 85)(key, iter(cell.to_batches())))
    assert links.num_rows == 19 and set(links.column("b").to_pylist()) == set(range(1, 20))
