"""Staging and market-gap jobs against expected-result SQL run in DuckDB."""

from __future__ import annotations

import pytest

from gapscope.jobs import market, staging
from gapscope.sources.store import TableStore
from tests.helpers import assert_same_rows


def test_staged_rows_match_sql(spark, medium_dir, out_root):
    staged = staging.stage_licence_feed(spark, medium_dir, out_root)
    assert_same_rows(staged, staging.STAGED_ROWS_SQL, medium_dir)


def test_staging_audit_balances(spark, medium_dir):
    audit = staging.staging_audit(spark, medium_dir)
    assert_same_rows(audit, staging.STAGING_AUDIT_SQL, medium_dir)
    row = audit.first()
    assert row.received == row.dropped + row.kept
    assert row.dropped == row.dropped_unknown_city + row.dropped_bad_zip


def test_rejected_records(spark, medium_dir, out_root):
    assert_same_rows(staging.rejected_records(spark, medium_dir, out_root), staging.REJECTED_RECORDS_SQL, medium_dir)


def test_category_breakdown_is_ordered(spark, medium_dir):
    assert_same_rows(staging.category_breakdown(spark, medium_dir), staging.CATEGORY_BREAKDOWN_SQL, medium_dir, ordered=True)


def test_capped_city_extract(spark, medium_dir):
    assert_same_rows(staging.capped_city_extract(spark, medium_dir), staging.CAPPED_CITY_EXTRACT_SQL, medium_dir)


def test_market_gap_matches_sql(spark, medium_dir):
    assert_same_rows(market.market_gap(spark, medium_dir), market.MARKET_GAP_SQL, medium_dir)


def test_market_gap_is_sorted(spark, small_dir):
    keys = [(r.city, r.zip_code, r.strategic_category) for r in market.market_gap(spark, small_dir).collect()]
    assert keys == sorted(keys)


def test_matched_descriptions_and_active(spark, medium_dir):
    assert_same_rows(
        market.market_gap_matched_descriptions(spark, medium_dir),
        market.MARKET_GAP_MATCHED_DESCRIPTIONS_SQL,
        medium_dir,
    )
    assert_same_rows(market.active_market_gap(spark, medium_dir), market.ACTIVE_MARKET_GAP_SQL, medium_dir)


def test_counts_and_averages(spark, medium_dir):
    assert_same_rows(market.competitor_counts(spark, medium_dir), market.COMPETITOR_COUNTS_SQL, medium_dir)
    assert_same_rows(market.regional_averages(spark, medium_dir), market.REGIONAL_AVERAGES_SQL, medium_dir)


def test_warehouse_view_equals_direct_scores(spark, medium_dir, out_root):
    sizes = {r.table_name: r.row_count for r in market.build_warehouse(spark, medium_dir, out_root).collect()}
    view = spark.table("market_gap")
    direct = market.market_gap(spark, medium_dir)
    assert sizes["market_gap"] == direct.count()
    from tests.helpers import normalized

    assert normalized(view.collect()) == normalized(direct.collect())
    # Cell counts add up to the fact table, and keys are dense.
    assert sum(r.competitor_count for r in direct.collect()) == sizes["fact_market_activity"]
    store_fact = TableStore(spark, out_root).read("fact_market_activity")
    keys = sorted(r.fact_key for r in store_fact.select("fact_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_rebuild_gives_same_tables(spark, small_dir, out_root):
    first = sorted(map(tuple, market.build_warehouse(spark, small_dir, out_root).collect()))
    dims1 = sorted(map(tuple, TableStore(spark, out_root).read("dim_industries").collect()))
    second = sorted(map(tuple, market.build_warehouse(spark, small_dir, out_root).collect()))
    dims2 = sorted(map(tuple, TableStore(spark, out_root).read("dim_industries").collect()))
    assert first == second and dims1 == dims2


@pytest.mark.parametrize("cap", [1, 37, 1000, 5000])
def test_capped_extract_cut_matches_brute_force(spark, medium_dir, cap):
    from gapscope.operators.staging import capped_city_extract
    from gapscope.sources.landed import Landed

    landed = Landed(spark, medium_dir)
    allowed = {r.city for r in landed.city_profiles.where("in_scope").collect()}
    rows = [r for r in landed.licence_feed.collect() if r.city in allowed]
    expected = sorted(rows, key=lambda r: r.record_id)[:cap]
    got = sorted(capped_city_extract(landed.licence_feed, landed.city_profiles, cap).collect(), key=lambda r: r.record_id)
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_cut_leaves_few_more_rows_than_wanted(spark):
    """Ids far apart, close together and repeated many times."""
    from gapscope.operators.staging import cut_after

    ids = [-(10**15), *range(0, 40_000, 2), *[50_001] * 5_000, *range(10**12, 10**12 + 30_000)]
    rows = spark.createDataFrame([(i,) for i in ids], "record_id BIGINT")
    for count in (1, 2, 777, 20_001, 20_002, 25_001, 30_000, len(ids) - 1):
        cut = cut_after(rows, "record_id", count)
        kept = sum(i <= cut for i in ids)
        assert count <= kept <= max(count * 1.01, 25_001 if 20_001 < count <= 25_001 else 0)
    assert cut_after(rows, "record_id", len(ids)) is None


def test_dimensions_match_plain_python(spark, medium_dir, out_root):
    """Every column, and keys in the order of the members, by code point with nulls last."""
    from gapscope.jobs.common import Inputs

    inputs = Inputs.load(spark, medium_dir)
    staged = inputs.staged_feed().collect()
    population = {r.city: r.population or 0 for r in inputs.city_profiles.collect()}
    places = {}
    for row in staged:
        places.setdefault((row.city, row.zip_code), []).append((row.latitude, row.longitude))
    locations = sorted(market.dim_locations(spark, medium_dir, out_root).collect())
    assert [tuple(r)[:4] for r in locations] == [(i, *place, population[place[0]]) for i, place in enumerate(sorted(places), 1)]
    for row in locations:
        points = places[row.city, row.zip_code]
        means = [sum(values) / len(points) for values in zip(*points, strict=True)]
        assert (row.centroid_lat, row.centroid_lon) == pytest.approx(means, abs=1e-9)
    members = {(r.naics_code, r.naics_description, r.strategic_category) for r in staged}
    ordered = sorted(members, key=lambda member: [(value is None, value or "") for value in member])
    industries = sorted(market.dim_industries(spark, medium_dir, out_root).collect(), key=lambda r: r.industry_key)
    assert [tuple(r) for r in industries] == [(i, *member) for i, member in enumerate(ordered, 1)]


def test_listing_from_warehouse_equals_direct_listing(spark, medium_dir, out_root):
    from gapscope.jobs.common import Inputs
    from gapscope.operators import explore

    market.build_warehouse(spark, medium_dir, out_root)
    def read(name):
        return TableStore(spark, out_root).read(name)

    selection = explore.selection_condition("ALDERMOOR", "All", "Food & Drink")
    from_tables = explore.listing_from_warehouse(read("fact_market_activity"), read("dim_locations"), read("dim_industries"), selection)
    direct = explore.listing_rows(Inputs.load(spark, medium_dir).staged_feed(), selection)
    from tests.helpers import normalized

    assert normalized(from_tables.collect()) == normalized(direct.collect())


def test_staging_reports_are_written(spark, medium_dir, out_root):
    staging.stage_licence_feed(spark, medium_dir, out_root)
    audit = TableStore(spark, out_root).read(staging.STAGING_AUDIT_TABLE)
    assert_same_rows(audit, staging.STAGING_AUDIT_SQL, medium_dir)
    categories = TableStore(spark, out_root).read(staging.STAGING_CATEGORY_TABLE)
    assert_same_rows(categories, staging.CATEGORY_BREAKDOWN_SQL, medium_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zip_population_scores_match_sql(spark, data_root, folder):
    landed_dir = f"{data_root}/{folder}"
    assert_same_rows(market.zip_population_scores(spark, landed_dir), market.ZIP_POPULATION_SCORES_SQL, landed_dir)
