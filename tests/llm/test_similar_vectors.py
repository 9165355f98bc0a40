from __future__ import annotations

import numpy as np

from gapscope.llm.similar_vectors import similar_embeddings, similar_vector_groups


def expected(rows, threshold=0.95):
    """Every pair compared, and the smallest id reachable over links."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = sorted(good)
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    linked = x @ x.T >= threshold
    label = np.arange(len(ids))
    while True:
        after = np.array([label[row].min() for row in linked])
        if (after == label).all():
            break
        label = after
    known = {i: (int(linked[k].sum()) - 1, ids[label[k]]) for k, i in enumerate(ids)}
    return {i: known.get(i, (0, i)) for i, _ in rows}


def compare(got, rows):
    want = expected(rows)
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_whole_table(spark, medium_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()]
    compare(similar_embeddings(spark, medium_dir).collect(), rows)


def test_odd_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(6, 8))
    rows = [(i, (base[i % 6] + rng.normal(size=8) * 0.12).tolist()) for i in range(10, 60)]
    rows += [(1, None), (2, []), (3, [0.0] * 8), (4, [1.0, None] * 4), (5, [float("nan")] + [1.0] * 7), (6, [float("inf")] + [1.0] * 7)]
    rows += [(7, rows[0][1]), (8, rows[0][1]), (9, [2 * x for x in rows[0][1]])]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>").selectExpr("*", "1 AS id", "2 AS component")
    compare(similar_vector_groups(table).collect(), rows)
    assert similar_vector_groups(table.where("FALSE")).collect() == []
    assert [r.n_links for r in similar_vector_groups(table.where("vec_id <= 6")).collect()] == [0] * 6


def test_links_between_tight_groups(spark):
    """Each vector has more close neighbours in its own group than a list holds."""
    rng = np.random.default_rng(9)
    centres = np.eye(32)[0] + rng.normal(size=(20, 32)) * 0.02
    rows = [(i, (centres[i % 20] + rng.normal(size=32) * 0.003).tolist()) for i in range(240)]
    assert set(expected(rows).values()) == {(239, 0)}
    compare(similar_vector_groups(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect(), rows)
