"""Heavily skewed input built by the test: one record re-delivered thousands of
times, one business identifier on a third of the rows, and one city holding most
of them.  Results must stay exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapscope.jobs import dashboard, history, market, quality
from gapscope.jobs import analytics
from tests.helpers import LANDED_TABLES, assert_same_rows
from tests.test_analytics import _brute_force_entities


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, scratch):
    target = f"{scratch}/skewed"
    for table in LANDED_TABLES:
        if table != "licence_feed":
            spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{target}/{table}.parquet")
    feed = spark.read.parquet(f"{small_dir}/licence_feed.parquet")
    shared = feed.withColumn(
        "ubi", F.when(F.col("record_id") % 3 == 0, F.lit("100000001")).otherwise(F.col("ubi"))
    )  # one business identifier on a third of the rows
    hot = shared.where("city = 'BRIMSTEAD' AND zip IS NOT NULL").orderBy("record_id").limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("_copy")).drop("_copy")
    shared.unionByName(copies).write.parquet(f"{target}/licence_feed.parquet")  # 3000 re-deliveries of one record
    return target


CASES = [
    ("market_gap", market.market_gap, market.MARKET_GAP_SQL),
    ("all_selection_kpis", dashboard.all_selection_kpis, dashboard.ALL_SELECTION_KPIS_SQL),
    ("distinct_businesses_per_cell", dashboard.distinct_businesses_per_cell, dashboard.DISTINCT_BUSINESSES_PER_CELL_SQL),
    ("dedupe_exact_repeats", quality.dedupe_exact_repeats, quality.DEDUPE_EXACT_REPEATS_SQL),
    ("multi_licence_businesses", quality.multi_licence_businesses, quality.MULTI_LICENCE_BUSINESSES_SQL),
    ("feed_column_profile", quality.feed_column_profile, quality.FEED_COLUMN_PROFILE_SQL),
    ("licence_status_history", history.licence_status_history, history.LICENCE_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_skewed_input_stays_exact(spark, skewed_dir, name, job, sql):
    assert_same_rows(job(spark, skewed_dir), sql, skewed_dir)


def test_current_upsert_with_skew(spark, skewed_dir, out_root):
    assert_same_rows(history.licence_current_upsert(spark, skewed_dir, out_root), history.LICENCE_CURRENT_SQL, skewed_dir)


def test_entities_with_one_huge_business(spark, skewed_dir):
    rows = [
        tuple(r)
        for r in spark.read.parquet(f"{skewed_dir}/licence_feed.parquet")
        .select("license_number", "ubi", "trade_name", "zip")
        .collect()
    ]
    expected = _brute_force_entities(rows)
    got = {r.license_number: (r.entity_id, r.entity_size) for r in analytics.business_entity_resolution(spark, skewed_dir).collect()}
    assert got == expected
    assert max(size for _, size in got.values()) > len(got) / 4
