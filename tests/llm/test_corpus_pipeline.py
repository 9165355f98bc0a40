from __future__ import annotations

import re

import corpus_pipeline
from gapscope.llm.tables import read_table


def test_each_stage_on_what_the_last_one_kept(spark, medium_dir, out_root):
    docs = read_table(spark, medium_dir, "documents")
    columns, texts = docs.columns, {"start": {r.doc_id: r.text for r in docs.collect()}}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, medium_dir).write.parquet(f"{out_root}/{name}")
        docs = spark.read.parquet(f"{out_root}/{name}")
        if name != "packing":
            assert docs.columns == columns
            texts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert len(texts["start"]) * 0.85 < len(texts["toxicity"]) < len(texts["start"])
    assert len(texts["near duplicates"]) < len(texts["toxicity"])
    assert texts["personal data"].keys() == texts["near duplicates"].keys()
    assert not any(re.search(r"\w@[a-z0-9-]+\.\w|[0-9]{1,3}(\.[0-9]{1,3}){3}", t or "") for t in texts["personal data"].values())
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == texts["mixing"].keys()


def test_odd_documents(spark, small_dir):
    rows = [(None, "a b", None, None, None), (1, None, "en", None, 0), (1, None, "en", None, 0), (2, "", None, "s", 9)]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        docs = docs.selectExpr("*", "1 AS spans", "2 AS copies", "3 AS score", "4 AS component_id")
        for name, stage in corpus_pipeline.STAGES[:4]:
            kept = stage(spark, docs, small_dir)
            assert kept.columns == docs.columns, name
            assert (kept.count() > 0) == (docs.count() > 0), name


def test_rows_delivered_twice_and_rows_without_an_id(spark, small_dir):
    """Made-up texts."""
    one, two, three = (" ".join(f"{word}{i}" for i in range(30)) for word in ("stone", "river", "cloud"))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (None, f"{two} more"), (3, three), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()]
    assert len(kept) == 4 and {(1, one), (3, three), (4, None)} < set(kept)
    assert [text.startswith(two) for doc_id, text in kept if doc_id is None] == [True]
