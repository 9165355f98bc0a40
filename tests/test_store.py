from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapscope.jobs import  streams
from gapscope.operators.lookups import Classifier
from gapscope.sources.store import TableStore
from tests.helpers import normalized


def test_failed_write_leaves_the_table_readable(spark, out_root):
    store = TableStore(spark, out_root)
    store.replace("t", spark.range(5))
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.replace("t", broken)
    assert store.read("t").count() == 5
    assert store.replace("t", spark.range(0)).collect() == []


def test_newest_row_of_each_key(spark, out_root):
    store = TableStore(spark, out_root)
    schema = "k STRING, v INT"
    for rows in ([("a", 1), (None, 2)], [], [("a", 3), ("b", None)]):
        store.upsert("t", spark.createDataFrame(rows, schema), ["k"])
    assert normalized(store.latest("t").collect()) == normalized([("a", 3), ("b", None), (None, 2)])


def test_many_updates_are_merged(spark, out_root, monkeypatch):
    monkeypatch.setattr("gapscope.sources.store.MERGE_AFTER", 3)
    store = TableStore(spark, out_root)
    for i in range(9):
        store.upsert("t", spark.createDataFrame([(i % 4, i)], "k INT, v INT"), ["k"])
        assert len(store.commits("t")) <= 3
    assert normalized(store.latest("t").collect()) == [(0, 8), (1, 5), (2, 6), (3, 7)]


def test_parts_of_a_table_are_replaced(spark, out_root, monkeypatch):
    monkeypatch.setattr("gapscope.sources.store.MERGE_AFTER", 2)
    store = TableStore(spark, out_root)
    for value, parts in enumerate([["a", "b"], ["b"], ["c"], ["a", "c"], ["b"]]):
        rows = [(part, value, i) for part in parts if (part, value) != ("b", 4) for i in range(2)]
        store.replace_parts("t", spark.createDataFrame(rows, "part STRING, value INT, i INT"), "part", parts)
    # Part b was last replaced by nothing.
    assert store.read("t").columns == ["part", "value", "i"]
    assert normalized(store.read("t").collect()) == [("a", 3, 0), ("a", 3, 1), ("c", 3, 0), ("c", 3, 1)]


def test_streams_classify_by_many_rules(spark, small_dir, out_root, monkeypatch):
    from gapscope.functions.classify import Rule

    one = Classifier.from_table

    def many(rules_df):
        known = one(rules_df)
        extra = tuple(Rule(10_000 + i, "exact", f"x{i}", f"Extra {i % 7}") for i in range(600))
        return Classifier(known.rules + extra, known.default)

    expected = normalized(streams.streaming_cell_counts(spark, small_dir, f"{out_root}/few").collect())
    monkeypatch.setattr(Classifier, "from_table", many)
    assert normalized(streams.streaming_cell_counts(spark, small_dir, f"{out_root}/many").collect()) == expected
