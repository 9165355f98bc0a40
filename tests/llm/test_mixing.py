from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapscope.llm.mixing import document_rates, mix_documents, mixing_rates
from gapscope.llm.tables import read_table


def test_rates_match_targets_and_stay_close_to_one(spark):
    rng = np.random.default_rng(2)
    members, tokens = rng.dirichlet([0.3, 0.3, 0.3], 400), rng.integers(1, 900, 400).astype(float)
    rows = [(i, m.tolist(), float(t)) for i, (m, t) in enumerate(zip(members, tokens, strict=True))]
    table = spark.createDataFrame(rows, "doc_id BIGINT, members ARRAY<DOUBLE>, tokens DOUBLE")
    targets = np.array([0.7, 0.2, 0.1])
    rate = np.array([r.rate for r in document_rates(table, targets).orderBy("doc_id").collect()])
    reached = (members * (tokens * rate)[:, None]).sum(axis=0)
    assert rate.min() >= 0 and np.allclose(reached / tokens.sum(), targets, atol=2e-3)
    # No other non-negative rates that match are much closer to one copy each.
    a = (members * tokens[:, None]).T
    unclipped = 1 + a.T @ np.linalg.solve(a @ a.T, targets * tokens.sum() - a.sum(axis=1))
    assert ((rate - 1) ** 2).sum() < 1.6 * ((unclipped - 1) ** 2).sum()


def _reached(spark, members, tokens, targets):
    rows = [(m.tolist(), float(t)) for m, t in zip(members, tokens, strict=True)]
    rated = document_rates(spark.createDataFrame(rows, "members ARRAY<DOUBLE>, tokens DOUBLE"), np.array(targets)).collect()
    assert min(r.rate for r in rated) >= 0
    return sum(np.array(r.members) * r.tokens * r.rate for r in rated) / tokens.sum()


def test_strong_targets_are_met_and_missed_ones_reported(spark):
    rng = np.random.default_rng(2)
    members, tokens = rng.dirichlet([0.3, 0.3, 0.3], 400), rng.integers(1, 900, 400)
    for targets in ([0.9, 0.05, 0.05], [0.98, 0.01, 0.01]):
        assert np.allclose(_reached(spark, members, tokens, targets), targets, atol=1e-3)
    # Every document belongs to both domains alike.
    with pytest.warns(UserWarning, match="missed by up to 40.00%"):
        assert np.allclose(_reached(spark, np.full((9, 2), 0.5), np.full(9, 10), [0.9, 0.1]), 0.5)


def test_languages_are_told_apart_and_evened(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = mixing_rates(spark, medium_dir).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    known = [r for r in rows if r.tokens > 20 and r.lang]
    assert sum(r.domain[:2] == r.lang for r in known) > 0.85 * len(known)
    share = {w: {lang: 0.0 for lang in ("en", "es")} for w in ("before", "after")}
    for r in known:
        if r.lang in share["before"]:
            share["before"][r.lang] += r.tokens
            share["after"][r.lang] += r.tokens * r.rate
    assert share["after"]["es"] / share["after"]["en"] > 1.5 * share["before"]["es"] / share["before"]["en"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "x " * 9), (3, "x " * 9)], "doc_id BIGINT, text STRING")
    none = spark.createDataFrame([], "doc_id BIGINT, domain STRING")
    got = mix_documents(docs.withColumn("rate", F.lit("x")), none).collect()
    assert sorted(r.tokens for r in got) == [0, 0, 2, 9, 9] and all(r.rate == 1 and r.copies == 1 for r in got)
    assert mix_documents(docs.where("FALSE"), none).collect() == []


def test_tokens_are_words_whatever_parts_them(spark):
    texts = ["a\tb\tc", "  a   b \r\n\r\n    c\t\t", "a b\nc", " \t\n "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = mix_documents(docs, spark.createDataFrame([], "doc_id BIGINT, domain STRING")).collect()
    assert {r.doc_id: r.tokens for r in got} == {i: len(text.split()) for i, text in enumerate(texts)}


def test_domains_in_any_script_are_told_apart(spark):
    """Made-up texts of words drawn at random."""
    words = {
        "ru": "это был очень длинный день и все люди шли домой".split(),
        "bg": "това беше много дълъг ден и всички хора си отиваха".split(),
        "zh": "今天 天气 很好 我们 一起 去 公园 散步 吧".split(),
        "ar": "كان يوما طويلا جدا وذهب كل الناس الى البيت".split(),
        "en": "it was a very long day and all people went home".split(),
    }
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words[d], 40)), d) for i, d in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, domain STRING")
    got = mix_documents(docs, docs.where("doc_id < 100").select("doc_id", "domain")).collect()
    assert {r.doc_id: r.domain for r in got} == {i: d for i, _, d in rows}
    assert min(r.membership for r in got) > 0.9
