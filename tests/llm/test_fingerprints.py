from __future__ import annotations

import hashlib
import re

import pytest

from gapscope.llm.fingerprints import document_fingerprints, fingerprint_edits


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(rows, got):
    rows = sorted(((i, t or "") for i, t in rows), reverse=True)
    got = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    errors = []
    for at, (doc_id, text) in enumerate(rows):
        following = rows[(at + 1) % len(rows)][1]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        r = got[doc_id]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [abs(r.near_edited - similarity(text, edited)), abs(r.near_next - similarity(text, following))]
    # Two of very few shingles can fall into one bin, which leaves rare large errors.
    assert sum(e > 0.15 for e in errors) <= 0.01 * len(errors) + 1 and sum(errors) / len(errors) < 0.03


def test_whole_table(spark, medium_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    check(rows, document_fingerprints(spark, medium_dir).collect())


@pytest.mark.parametrize("count", [1, 2, 9])
def test_odd_texts(spark, count):
    texts = ["same words in here twice now", "", None, "Same  words\nin here twice now ", "one", "é ü ß " * 400, " ", "x", "y z"]
    rows = [(7 * i - 3, t) for i, t in enumerate(texts[:count])]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS digits", "2 AS next")
    got = fingerprint_edits(docs).collect()
    check(rows, got)
    if count == 9:
        prints = {r.doc_id: r.fingerprint for r in got}
        assert prints[-3] == prints[18] and prints[4] == prints[11] == prints[39] == ""


def test_no_rows_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert fingerprint_edits(empty).collect() == []
    odd = spark.createDataFrame([(None, "a"), (1, "a b"), (1, "a b"), (None, None)], "doc_id BIGINT, text STRING")
    assert len(fingerprint_edits(odd).collect()) == 4
