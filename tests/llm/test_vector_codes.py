"""Vector codes against plain k-means on whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gapscope.llm.vector_codes import learn_codes, with_label_errors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, code STRING, x INT"


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * v) for v in vector]) for i, vector in rows)
    size = len(kept[0][1]) // parts
    pieces = {i: [v[p * size : p * size + size] for p in range(parts)] for i, v in kept}
    books = [[pieces[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def assign():
        codes, errors = {}, {}
        for i, piece in pieces.items():
            best = [min((sum((a - b) ** 2 for a, b in zip(piece[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)]
            codes[i], errors[i] = bytes(k for _, k in best), sum(d for d, _ in best)
        return codes, errors

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [piece[p] for i, piece in pieces.items() if codes[i][p] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return *assign(), books


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    # Coarse values, so that equal distances and repeated parts occur.
    return [(i * 3, (np.round(16 * (centres[i % 12] + 0.1 * rng.normal(size=8))) / 16).astype(np.float32).tolist()) for i in range(400)]


@pytest.mark.parametrize("rounds", [0, 2, 7])
def test_codes_equal_plain_k_means(spark, vectors, rounds):
    odd = [(1, None, 1), (2, [None] * 8, 1), (4, [math.nan] * 8, 2), (5, [math.inf] * 8, 2), (7, [1.0] * 4, 3), (8, [], 3)]
    rows = [*odd, *((i, v, i % 3 or None) for i, v in vectors)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    codes, books = learn_codes(df, parts=4, entries=16, rounds=rounds)
    wanted, errors, wanted_books = plain_codes(vectors, 4, 16, rounds)
    got = {r.vec_id: r for r in with_label_errors(codes).collect()}
    assert got.pop(7).code is None
    assert {i: bytes(r.code) for i, r in got.items()} == wanted
    assert {i: r.error for i, r in got.items()} == errors
    assert books.history[-1].tolist() == wanted_books
    assert all(r.label_error == sum(errors[i] for i, o in got.items() if o.label == r.label) for r in got.values())
    if rounds == 7:  # the codebooks hardly move any more, and bounds spare most comparisons
        assert sum(r.rescans for r in got.values()) < 0.3 * 4 * len(got)


def test_few_equal_and_huge_vectors(spark):
    """Huge components stay at a limit; repeated rows without an id are all kept."""
    rows = [(None, [3e38, -3e38], None, "", 0)] * 3 + [(1, [0.0, -0.001], 1, "", 0)]
    codes, books = learn_codes(spark.createDataFrame(rows, SCHEMA), parts=2, entries=4)
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0, 0]
    assert books.history[-1][1][0].tolist() == [-1]


def test_empty_table(spark):
    codes, _ = learn_codes(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(codes).count() == 0
