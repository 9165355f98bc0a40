from __future__ import annotations

import random

from pyspark.sql import functions as F

from gapscope.llm.toxicity import fit, score_documents, toxicity_scores


def test_learns_sentences_from_document_labels(spark):
    """Invented words: 'grolf' and 'vrekk' stand for insults."""
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(60)]

    def text(toxic):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(10)]
        if toxic:
            sentences[rng.randrange(10)] += f" {rng.choice(['Grolf', 'vrekk'])}!! " + rng.choice(plain)
        return ". ".join(sentences) + "."

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = fit(table.where("doc_id < 200").select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in score_documents(table.withColumn("score", F.lit("x")), model).collect()}
    assert all((got[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert all(
        any(w in s.lower() for w in ("grolf", "vrekk")) for i, _, toxic in rows if toxic for s in got[i].offending
    )


def test_long_clean_text_stays_clean(spark):
    """Invented words: 'grolf' stands for an insult."""
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("stone", "river", "cloud", "field") for b in "abcdefgh"]

    def text(sentences):
        return ". ".join(" ".join(rng.choices(plain, k=6)) for _ in range(sentences))

    rows = [(i, text(8) + (" grolf." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = fit(table, table.select("doc_id", "toxic"))
    book = text(100_000)
    books = spark.createDataFrame([(1, book), (2, book + " grolf.")], "doc_id BIGINT, text STRING")
    got = {r.doc_id: r for r in score_documents(books, model).collect()}
    assert got[1].score < 0.5 <= got[2].score
    assert got[1].offending == [] and len(got[2].offending) == 1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "... !?"), (None, "a b"), (4, "a " * 200_000), (4, "a")], "doc_id BIGINT, text STRING"
    )
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 0)], "doc_id BIGINT, toxic INT")
    rows = score_documents(docs, fit(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= r.score < 0.5 or r.doc_id == 4 for r in rows)
    none = docs.where("FALSE")
    assert score_documents(none, fit(none, labels)).collect() == []


def test_held_out_documents_are_ranked_right(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = toxicity_scores(spark, medium_dir).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    better = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert better > 0.9
