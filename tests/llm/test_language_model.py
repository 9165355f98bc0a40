from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapscope.llm.language_model import BACKOFF, language_model_scores, score_texts


def expected(rows, order):
    """The automaton followed word by word over dictionaries."""
    tokens = {}
    for doc_id, text, learn in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        tokens[doc_id] = [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]
    counts = Counter()
    for doc_id, _, learn in rows:
        t = tokens[doc_id]
        counts.update(tuple(t[i : i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1) if learn)
    total = sum(c for g, c in counts.items() if len(g) == 1)
    kinds = sum(len(g) == 1 for g in counts)

    def chance(state, word):
        if not state:
            return (counts[(word,)] + 1) / (total + kinds + 1)
        shorter = chance(state[1:], word)
        if not counts[state]:
            return shorter
        return (1 - BACKOFF) * counts[(*state, word)] / counts[state] + BACKOFF * shorter

    result = {}
    for doc_id, t in tokens.items():
        base = sum(math.log10(chance((), w)) for w in t)
        score = sum(math.log10(chance(tuple(t[max(0, i - order + 1) : i]), w)) for i, w in enumerate(t))
        result[doc_id] = (len(t), sum(counts[(w,)] > 0 for w in t), total, pytest.approx(base), pytest.approx(score))
    return result


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_following_the_automaton_word_by_word(spark, order):
    texts = ["A b c a B", "a b\nc d", None, "", " ", "x", "a b c a b", "ab", "é É " * 50, "a b"]
    rows = [(i, t, i % 4 != 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, learn BOOLEAN").withColumn("block", F.lit("x"))
    got = {r[0]: tuple(r)[1:] for r in score_texts(docs, order).collect()}
    assert got == expected(rows, order)
    assert score_texts(docs.where("FALSE"), order).collect() == []


def test_held_out_documents_are_likelier_than_by_single_words(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).collect()
    texts = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 != 2) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()]
    want = expected(texts, 2)
    assert all(tuple(r)[2:] == want[r.doc_id] for r in rows) and len(rows) == len(want)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
