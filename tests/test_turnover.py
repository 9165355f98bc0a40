"""Turnover, unmet demand and map tiles against SQL over the same tables."""

from __future__ import annotations

import re

import pytest

from gapscope.jobs import dashboard, history, quality
from gapscope.jobs.common import Inputs
from gapscope.operators import quality as checks
from gapscope.operators import trends
from gapscope.operators.predict import predict_missing_categories
from tests.helpers import assert_same_rows

JOBS = [
    (history.market_turnover, history.MARKET_TURNOVER_SQL),
    (history.unmet_demand, history.UNMET_DEMAND_SQL),
    (dashboard.map_tiles, dashboard.MAP_TILES_SQL),
    (quality.batch_manifest_check, quality.BATCH_MANIFEST_CHECK_SQL),
    (quality.feed_column_profile, quality.FEED_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_matches_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_shortfalls_of_a_category_add_up_to_nothing(spark, medium_dir):
    rows = history.unmet_demand(spark, medium_dir).collect()
    assert [r.shortfall for r in rows] == sorted((r.shortfall for r in rows), reverse=True)
    for category in {r.strategic_category for r in rows}:
        assert sum(r.expected_count - r.competitor_count for r in rows if r.strategic_category == category) == pytest.approx(0, abs=1e-6)


def test_only_whole_arrays_count_as_delivered(spark):
    """Made-up bodies: text after the array and single quotes are not valid."""
    bodies = ['[{"a": 1}, {"a": 2}]', '[{"a": 1}] trailing', "[{'a': 1}]", "[]", '{"a": 1}']
    pages = spark.createDataFrame([(1, i, body) for i, body in enumerate(bodies)], "batch_id BIGINT, page_id BIGINT, body STRING")
    schema = "batch_id BIGINT, source STRING, declared_records BIGINT, landed_at STRING, http_status INT"
    batches = spark.createDataFrame([(1, "portal", 2, "x", 200)], schema)
    feed = spark.createDataFrame([], "batch_id BIGINT, record_id BIGINT")
    row = checks.batch_manifest_check(batches, feed, pages, "primary_feed").first()
    assert (row.received_records, row.verdict) == (2, "ok")


def test_instants_that_look_alike_stay_apart(spark):
    """Clocks in New York showed 01:30 twice on 2 November 2025."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feed = spark.sql("SELECT timestamp_micros(id * 3600000000 + 1762061400000000) AS at FROM range(2)")
        assert checks.feed_column_profile(feed).first().distinct_count == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_columns_are_profiled_one_at_a_time(spark, small_dir):
    """A task that holds the values of all columns at once runs out of memory and spills."""
    profile = quality.feed_column_profile(spark, small_dir)
    read = re.findall(r"ReadSchema: struct<([^>]*)>", profile._jdf.queryExecution().sparkPlan().toString())
    assert [column.split(":")[0] for column in read] == [row.column_name for row in profile.collect()]


def test_profile_of_odd_values(spark):
    feed = spark.createDataFrame([(1, None), (1, ""), (None, "\u2003 "), (2, "a"), (2, "A"), (2, "a ")] * 2, "k BIGINT, v STRING")
    assert [tuple(row) for row in checks.feed_column_profile(feed).collect()] == [("k", 2, 0, 2), ("v", 2, 4, 5)]
    assert checks.feed_column_profile(feed.limit(0)).collect() == []


def test_turnover_shuffles_no_unused_columns(spark, small_dir):
    plan = history.market_turnover(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "license_start_date" in plan
    assert "trade_name" not in plan and "ubi" not in plan


def test_turnover_of_odd_versions(spark):
    """Changes undone within a month, versions older than the licence's opening, and nulls."""
    versions = spark.sql(
        """SELECT license_number, version_no, status, timestamp(day) AS valid_from FROM VALUES
        ('a', 1, 'ACTIVE', '2024-03-05'), ('a', 2, 'CLOSED', '2024-03-20'), ('a', 3, 'ACTIVE', '2024-03-25'),
        ('a', 4, NULL, '2024-05-01'), ('b', 1, 'CLOSED', '2024-02-01'), ('b', 2, 'ACTIVE', '2024-02-02'),
        ('c', 1, 'ACTIVE', '2024-02-01'), ('d', 1, NULL, '2024-02-01') AS v (license_number, version_no, status, day)"""
    )
    current = spark.sql(
        """SELECT license_number, city, 'Food' AS strategic_category, to_timestamp(opened) AS open_date FROM VALUES
        ('a', 'X', '2024-01-10'), ('b', 'X', NULL), ('c', NULL, NULL), ('d', 'X', '2024-06-01') AS c (license_number, city, opened)"""
    )
    cities = spark.sql("SELECT 'X' AS city, true AS in_scope")
    rows = trends.market_turnover(versions, current, cities).orderBy("month").collect()
    assert [(str(row.month), *row[3:]) for row in rows] == [("2024-01-01", 1, 0, 1), ("2024-02-01", 1, 0, 2), ("2024-05-01", 0, 1, 1)]


def test_nothing_to_learn_from(spark, small_dir):
    inputs = Inputs.load(spark, small_dir)
    assert predict_missing_categories(inputs.landed.licence_feed.limit(0), inputs.classifier).collect() == []
