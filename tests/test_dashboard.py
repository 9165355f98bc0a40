"""Dashboard jobs against expected-result SQL run in DuckDB."""

from __future__ import annotations

import pytest

from gapscope.jobs import dashboard as dash
from gapscope.jobs import market as _market
from tests.helpers import assert_same_rows

CASES = [
    ("facet_cities", dash.facet_cities, dash.FACET_CITIES_SQL, True),
    ("facet_zip_codes", dash.facet_zip_codes, dash.FACET_ZIP_CODES_SQL, True),
    ("facet_categories", dash.facet_categories, dash.FACET_CATEGORIES_SQL, True),
    ("business_listing", dash.business_listing, dash.BUSINESS_LISTING_SQL, False),
    ("map_points", dash.map_points, dash.MAP_POINTS_SQL, False),
    ("map_center", dash.map_center, dash.MAP_CENTER_SQL, False),
    ("selection_totals", dash.selection_totals, dash.SELECTION_TOTALS_SQL, False),
    ("selection_kpis", dash.selection_kpis, dash.SELECTION_KPIS_SQL, False),
    ("all_selection_kpis", dash.all_selection_kpis, dash.ALL_SELECTION_KPIS_SQL, False),
    ("average_tenure", dash.average_tenure, dash.AVERAGE_TENURE_SQL, False),
    ("recent_entrants_per_cell", dash.recent_entrants_per_cell, dash.RECENT_ENTRANTS_PER_CELL_SQL, False),
    ("top_opportunity_cells", dash.top_opportunity_cells, dash.TOP_OPPORTUNITY_CELLS_SQL, False),
    ("city_market_summary", dash.city_market_summary, dash.CITY_MARKET_SUMMARY_SQL, False),
    ("gap_status_counts", dash.gap_status_counts, dash.GAP_STATUS_COUNTS_SQL, False),
    ("distinct_businesses_per_cell", dash.distinct_businesses_per_cell, dash.DISTINCT_BUSINESSES_PER_CELL_SQL, False),
    ("shared_zip_codes", dash.shared_zip_codes, dash.SHARED_ZIP_CODES_SQL, False),
    (
        "industry_description_conflicts",
        dash.industry_description_conflicts,
        dash.INDUSTRY_DESCRIPTION_CONFLICTS_SQL,
        False,
    ),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_dashboard_job_matches_sql(spark, medium_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir, ordered=ordered)


def test_listing_is_newest_first(spark, small_dir):
    dates = [r.open_date for r in dash.business_listing(spark, small_dir).collect()]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated, reverse=True)
    assert dates[: len(dated)] == dated


def test_single_selection_agrees_with_all_selections(spark, small_dir):
    every = {
        (r.city, r.zip_code, r.strategic_category): tuple(r)[3:]
        for r in dash.all_selection_kpis(spark, small_dir).collect()
    }
    one = dash.selection_kpis(spark, small_dir, city="BRIMSTEAD").collect()
    assert len(one) == 1 and tuple(one[0]) == every[("BRIMSTEAD", "All", "All")]


def test_empty_selection_has_no_kpi_row(spark, small_dir):
    assert dash.selection_kpis(spark, small_dir, city="NOWHERE").count() == 0
    totals = dash.selection_totals(spark, small_dir, city="NOWHERE").collect()
    assert len(totals) == 1 and totals[0].total_competitors is None


def test_city_category_mix(spark, medium_dir):
    assert_same_rows(dash.city_category_mix(spark, medium_dir), dash.CITY_CATEGORY_MIX_SQL, medium_dir)
    shares = {}
    for r in dash.city_category_mix(spark, medium_dir).collect():
        shares[r.city] = shares.get(r.city, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_business_directory(spark, medium_dir):
    directory = dash.business_directory(spark, medium_dir)
    assert directory.columns == ["Business Name", "NAICS Description", "Category", "City", "ZIP", "License Date", "Status"]
    assert_same_rows(directory, dash.BUSINESS_DIRECTORY_SQL, medium_dir)


def test_parameterised_sql_over_published_view(spark, small_dir, out_root):
    _market.build_warehouse(spark, small_dir, out_root)  # publishes the market_gap view
    by_sql = spark.sql(
        "SELECT SUM(competitor_count) AS n, COUNT(*) AS cells FROM market_gap WHERE city = :city AND zip_code = :zip",
        args={"city": "BRIMSTEAD", "zip": "93001"},
    ).first()
    cells = _market.market_gap(spark, small_dir).where("city = 'BRIMSTEAD' AND zip_code = '93001'")
    assert by_sql.cells == cells.count()
    assert by_sql.n == sum(r.competitor_count for r in cells.collect())
