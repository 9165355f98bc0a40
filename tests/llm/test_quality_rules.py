"""Quality measures against plain Python, and the order of the cascade."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from gapscope.llm import quality_rules
from gapscope.llm.quality_rules import DEFAULT_RULES, MEASURES, RuleStatistics, Texts, apply_rules, order_rules, run_cascade

SCHEMA = "doc_id BIGINT, text STRING, rejected_by STRING, n_words INT"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_exclamations": (text or "").count("!"),
        "n_lettered_words": sum(bool(re.search(r"[A-Za-z\x80-\U0010ffff]", w)) for w in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def made_up_texts():
    rng = random.Random(4)
    vocabulary = ["a", "A", "é", "汉字", "$5", "no!", "12", "x|y", "𝄞", "word", "longer"]
    texts = [None, "", "\n", " \n\t", "one", "a\n\na\r\na\n", "same " * 40, "y" * 3_000_000]
    for _ in range(150):
        words = rng.choices(vocabulary[: rng.randrange(1, 12)], k=rng.randrange(0, 90))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\t", "  ", "\n\n"]) for w in words))
    passage = " ".join(f"p{i}" for i in range(30))
    return [*texts, f"{passage} and {passage}", f"{passage.upper()} and {passage}"]


def test_measures_and_cascade_match_plain_python():
    texts = made_up_texts()
    wanted = [plain_measures(text) for text in texts]
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        failed, measured = run_cascade(Texts.of(pa.array(texts)), rules, tuple(MEASURES))
        for name in MEASURES:
            assert measured[name].tolist() == [row[name] for row in wanted], name
        for row, number in zip(wanted, failed, strict=True):
            verdicts = [bool(rule.rejects(*(np.int64(row[m]) for m in rule.measures))) for rule in rules]
            assert number == (verdicts.index(True) if any(verdicts) else -1)


def test_cheap_selective_rules_come_first():
    """The second rule rejects little that the first leaves; shared measures cost nothing twice."""
    rules = tuple(quality_rules.Rule(name, (m,), None) for name, m in [("slow", "a"), ("quick", "b"), ("alike", "c"), ("free", "b")])
    statistics = RuleStatistics(100, {0: 40, 0b0110: 30, 0b0001: 20, 0b0100: 1, 0b1000: 9}, {"a": 5.0, "b": 1.0, "c": 1.1})
    assert [rule.name for rule in order_rules(rules, statistics)] == ["quick", "free", "slow", "alike"]


def test_verdicts_hold_for_every_row(spark):
    texts = made_up_texts()
    rows = [(i if i % 7 else None, text, "x", 1) for i, text in enumerate([*texts, *texts[:9]])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = apply_rules(docs, report=("n_words",), sample_documents=40).collect()
    kept = {i: not any(r.rejects(*(np.int64(plain_measures(t)[m]) for m in r.measures)) for r in DEFAULT_RULES) for i, t, *_ in rows}
    assert len(got) == len(rows)
    assert all((row.rejected_by is None) == kept[row.doc_id] for row in got if row.doc_id is not None)
    assert apply_rules(docs.limit(0)).count() == 0
