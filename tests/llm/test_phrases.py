"""Collocations against counts made in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gapscope.llm.phrases import WordCodes, mine_phrases

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n BIGINT, ids STRING"


def expected(rows, min_count, max_words, per_language):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, max_words + 1):
                    if i + k <= len(words):
                        found[tuple(words[i : i + k])] += 1
    result = []
    for lang, found in counts.items():
        n = totals[lang]
        wanted = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i:j]
            for p, a in wanted.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= found[p[i:j]]
        }
        scored = []
        for p, a in wanted.items():
            if p not in covered:
                cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def made_up_texts():
    """Random words with a skewed vocabulary, set phrases and odd texts."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "New", "york", "é", "ß", "#", "a-b", "x"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = []
    for i in range(300):
        words = []
        for _ in range(rng.randrange(0, 60)):
            words += ["one", "Two", "three", "four", "five", "six"] if rng.random() < 0.05 else rng.choices(vocabulary, weights)
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for w in words)
        rows.append((text, rng.choice(["en", "en", "en", "de", None, "und"])))
    return [*rows, *rows[:20], (None, "en"), ("", None), (" .\n,", "fr"), ("the " * 3000, "en"), ("y" * 50_000, "de")]


@pytest.mark.parametrize("group_suffixes,coded_words", [(1_000_000, 1 << 20), (400, 30)])
def test_phrases_match_plain_counts(spark, group_suffixes, coded_words, monkeypatch):
    """Small groups split the frequent prefixes again and again, and most words have no short
    code; counts stay the same."""
    monkeypatch.setattr("gapscope.llm.phrases.CODED_WORDS", coded_words)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, text, lang, 1, "x") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = mine_phrases(docs, min_count=8, per_language=40, group_suffixes=group_suffixes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 8, 5, 40)


def test_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_frequent_phrases_need_no_more_passes(spark, monkeypatch):
    """Texts are split into words three times, however many words the large prefixes have."""
    passes = []
    frame = type(spark.range(1))
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda *args, **named: passes.append(args) or run(*args, **named))
    rows = [("one two three four five six " * 50, "en"), (None, "en"), ("one two three", None)] * 4
    docs = spark.createDataFrame([(i, text, lang, 1, "x") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = mine_phrases(docs, min_count=3, group_suffixes=100)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 3, 5, 2000)
    assert len(passes) == 3


@pytest.mark.parametrize("common", [[], [7], [2, 7, 9]])
def test_packed_suffixes_come_back(common):
    """Words without a code, also above and below all coded ones, keep their ids."""
    codes = WordCodes(np.array(common, dtype=np.uint64))
    rows = np.array([[1, 7, 0], [7, 9, 2], [12, 2, 1]], dtype=np.uint64)
    packed = codes.pack(rows, np.array([3, 1, 2]), np.array([0, 0, 4]))
    suffixes, counts = codes.unpack(pa.Table.from_batches([packed]), 3)
    assert suffixes.tolist() == rows.tolist() and counts.tolist() == [3, 1, 2]
