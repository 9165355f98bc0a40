from __future__ import annotations

from tokenizers import Tokenizer

from gapscope.llm.packing import default_tokenizer
from gapscope.llm.token_counts import TokenTotals, count_tokens

CHANGE = "source STRING, lang STRING, tokenizer STRING, tokens BIGINT, sign INT"


def test_batches_add_up_and_repeat_safely(spark, out_root):
    totals = TokenTotals(spark, f"{out_root}/totals")
    assert totals.totals().collect() == []
    insert = spark.createDataFrame([("a", "en", "v1", 5, 1), ("a", "en", "v1", 7, 1), (None, None, "v1", None, 1)], CHANGE)
    revise = spark.createDataFrame([("a", "en", "v1", 5, -1), ("a", "en", "v2", 6, 1), (None, None, "v1", 0, -1)], CHANGE)
    assert totals.apply(1, insert) and totals.apply(2, revise)
    assert not totals.apply(1, insert) and not totals.apply(2, revise)
    assert totals.apply(3, insert.where("FALSE"))
    assert sorted(map(tuple, totals.totals().collect())) == [("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6)]


def test_a_batch_stopped_before_its_end_does_not_count(spark, out_root):
    totals = TokenTotals(spark, f"{out_root}/totals")
    insert = spark.createDataFrame([("a", "en", "v1", 5, 1)] * 2, CHANGE)
    totals.apply(1, insert)
    # The rows of batch 2 are there, but not its success marker.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        totals.apply(2, insert)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 2, 10)]
    assert totals.apply(2, insert)
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 4, 20)]


def test_counts_equal_the_tokenizer(spark):
    texts = [None, "", "a  b\n", "One two", "word " * 900, "a<|endoftext|>b"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id INT, text STRING, lang STRING, source STRING")
    whole = Tokenizer.from_file(default_tokenizer())
    got = {r.doc_id: r.tokens for r in count_tokens(docs.selectExpr("*", "1 AS tokens"), default_tokenizer()).collect()}
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
