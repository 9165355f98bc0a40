"""A small hand-built market with known answers, the industry fan-out, and the
shape of the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest

from gapscope.jobs import dashboard, market
from gapscope.operators import explore, scoring, warehouse
from gapscope.operators.staging import STAGING_COLUMNS
from gapscope.sources.store import materialize

STAGED_SCHEMA = (
    "record_id long, ubi string, business_name string, city string, zip_code string, latitude double, "
    "longitude double, naics_code string, naics_description string, strategic_category string, "
    "open_date timestamp_ntz, status string"
)
# Made-up cities and populations for the test.
PROFILES = [
    ("OAKHAVEN", 47.0, -122.0, 640000, True, ["90101", "90102"]),
    ("MILLFORD", 47.1, -122.1, 90000, True, ["90201"]),
    ("DUNMERE", 47.2, -122.2, 12000, True, ["90301"]),
]
PROFILE_SCHEMA = "city string, centroid_lat double, centroid_lon double, population int, in_scope boolean, zip_codes array<string>"


def _staged(spark, cells):
    rows, rid = [], 0
    for city, zip_code, code, category, n in cells:
        for _ in range(n):
            rid += 1
            rows.append(
                (rid, f"B{rid}", f"Shop {rid}", city, zip_code, 47.0, -122.0, code, "desc " + code, category,
                 dt.datetime(2020, 1, 1), "ACTIVE")
            )
    return spark.createDataFrame(rows, STAGED_SCHEMA)


@pytest.fixture()
def golden(spark):
    cells = [
        ("MILLFORD", "90201", "722511", "Restaurants", 8),
        ("OAKHAVEN", "90101", "722511", "Restaurants", 18),
        ("OAKHAVEN", "90102", "722511", "Restaurants", 12),
        ("DUNMERE", "90301", "722511", "Restaurants", 2),
        ("DUNMERE", "90301", "445110", "Retail", 30),
    ]
    return _staged(spark, cells), spark.createDataFrame(PROFILES, PROFILE_SCHEMA)


def test_golden_market_scores(golden):
    staged, profiles = golden
    got = {
        (r.city, r.zip_code, r.strategic_category): (
            r.competitor_count, r.regional_avg_count, r.msi_score, r.opportunity_score, r.density_per_10k, r.market_gap_status
        )
        for r in scoring.market_gap_from_staged(staged, profiles).collect()
    }
    assert got == {
        ("MILLFORD", "90201", "Restaurants"): (8, 10.0, 0.8, 10000.0, 0.89, "Balanced Market"),
        ("OAKHAVEN", "90101", "Restaurants"): (18, 10.0, 1.8, 33684.2, 0.28, "Highly Saturated"),
        ("OAKHAVEN", "90102", "Restaurants"): (12, 10.0, 1.2, 49230.8, 0.19, "Balanced Market"),
        ("DUNMERE", "90301", "Restaurants"): (2, 10.0, 0.2, 4000.0, 1.67, "High Opportunity"),
        ("DUNMERE", "90301", "Retail"): (30, 30.0, 1.0, 387.1, 25.0, "Balanced Market"),
    }


def test_golden_selection_kpis(golden):
    staged, profiles = golden
    scored = explore.scored_activity(explore.cell_activity(staged, profiles, dt.date(2024, 1, 1)))
    expected = {
        ("OAKHAVEN", "All", "All"): (30, 0.235, 41457.5, "Excellent"),
        ("DUNMERE", "All", "All"): (32, 13.335, 2193.55, "Good"),
        ("DUNMERE", "All", "Retail"): (30, 25.0, 387.1, "Fair"),
    }
    rows = {(r.city, r.zip_code, r.strategic_category): r for r in explore.all_selection_kpis(scored).collect()}
    for key, (total, density, opp, rating) in expected.items():
        r = rows[key]
        assert (r.total_competitors, r.opportunity_rating) == (total, rating)
        assert r.avg_density == pytest.approx(density, abs=1e-9)
        assert r.avg_opportunity == pytest.approx(opp, abs=1e-9)
        assert r.avg_tenure_years == pytest.approx(1461 / 365.25)
        single = explore.selection_kpis(scored, *key).first()
        assert tuple(single) == tuple(r)[3:]
    # 12 selections: per city, per city+ZIP, per city+category, per cell.
    assert len(rows) == 3 + 4 + 4 + 5


def test_fan_out_repeats_records_per_description(spark, scratch):
    rows = [
        (1, "u1", "a", "OAKHAVEN", "90101", 47.6, -122.3, "541511", "Software", "Other Local Services", None, "ACTIVE"),
        (2, "u2", "b", "OAKHAVEN", "90101", 47.6, -122.3, "541511", "Software (old)", "Other Local Services", None, "ACTIVE"),
        (3, "u3", "c", "OAKHAVEN", "90102", 47.6, -122.3, "541511", "Software", "Other Local Services", None, "ACTIVE"),
    ]
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    profiles = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    industries = warehouse.dim_industries(staged)
    locations = warehouse.dim_locations(staged, profiles)
    fact = warehouse.fact_market_activity(staged, locations, industries)
    assert industries.count() == 2 and fact.count() == 6
    assert sorted(r.fact_key for r in fact.collect()) == [1, 2, 3, 4, 5, 6]
    once = warehouse.fact_market_activity(staged, locations, industries, match_description=True)
    assert once.count() == 3
    counts = {r.zip_code: r.competitor_count for r in scoring.cells_from_staged(staged, profiles).collect()}
    assert counts == {"90101": 4, "90102": 2}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("job", [market.market_gap, dashboard.all_selection_kpis, market.competitor_counts])
def test_scores_read_the_feed_once_and_hold_no_key_in_one_task(spark, small_dir, job, monkeypatch):
    written = []

    def record(df, label):
        written.append(_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(scoring, "materialize", record)
    monkeypatch.setattr(explore, "materialize", record)
    plans = [_plan(job(spark, small_dir)), *written]
    assert sum(plan.count("licence_feed.parquet") for plan in plans) == 1
    for plan in plans:
        assert "EvalPython" not in plan
        assert "business_legal_name" not in plan  # unused columns are pruned from the scan
        assert "SinglePartition" not in plan and "Window" not in plan


def test_half_the_records_without_a_code(spark):
    """Records without a code count once for each description of such records."""
    profiles = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    rows = [
        (i, "u", "a", "OAKHAVEN", f"9010{i % 2}", 1.0 * i, 2.0, None if i % 4 < 2 else "1", f"d{i % 8}" if i % 8 else None, "Other", None, "ACTIVE")
        for i in range(800)
    ]
    cells = scoring.cells_from_staged(spark.createDataFrame(rows, STAGED_SCHEMA), profiles).collect()
    # Each code has 4 descriptions, null among them.
    assert {(r.zip_code, r.competitor_count, r.latitude) for r in cells} == {("90100", 1600, 399.0), ("90101", 1600, 400.0)}


def test_staging_plan_is_narrow(spark, small_dir):
    from gapscope.jobs.common import Inputs

    plan = _plan(Inputs.load(spark, small_dir).staged_feed())
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert list(Inputs.load(spark, small_dir).staged_feed().columns) == ["record_id", *STAGING_COLUMNS]
