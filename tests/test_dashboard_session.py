"""Answers from the stored warehouse against the figures computed from the landed feed."""

from __future__ import annotations

import datetime as dt

import pytest

from gapscope.config import ALL
from gapscope.jobs import dashboard, market
from gapscope.jobs.common import Inputs
from gapscope.jobs.dashboard_session import (
    EXAMPLE_CLICKS,
    EXAMPLE_LISTINGS,
    dashboard_listings,
    dashboard_session,
    query_warehouse,
)
from gapscope.operators import explore
from gapscope.sources.store import TableStore
from tests.helpers import normalized


def test_clicks_are_answered_from_stored_tables(spark, medium_dir, out_root):
    clicks = (*EXAMPLE_CLICKS, ("NO SUCH CITY", ALL, ALL))  # made up for the test
    answers = {r.click: r for r in dashboard_session(spark, medium_dir, out_root, clicks).collect()}
    cells = [(r.city, r.zip_code, r.strategic_category) for r in market.market_gap(spark, medium_dir).collect()]
    figures = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard.all_selection_kpis(spark, medium_dir).collect()}
    assert set(answers) == {n for n, c in enumerate(clicks, 1) if c[0] in {cell[0] for cell in cells}}
    for number, got in answers.items():
        city, zip_code, category = clicks[number - 1]
        zips = [ALL, *sorted({c[1] for c in cells if c[0] == city})]
        zip_code = zip_code if zip_code in zips else ALL
        categories = [ALL, *sorted({c[2] for c in cells if c[0] == city and zip_code in (ALL, c[1])})]
        category = category if category in categories else ALL
        assert tuple(got)[1:6] == (city, zips, zip_code, categories, category)
        assert normalized([tuple(got)[6:]]) == normalized([figures[city, zip_code, category]])

    # Another session sees the same tables; a quote in a value is an ordinary character.
    other = spark.newSession()
    count = "SELECT count(*) AS n FROM {market_gap} WHERE city = :city"
    store = TableStore(other, out_root)
    assert query_warehouse(other, store, count, {"city": cells[0][0]}).first().n == sum(c[0] == cells[0][0] for c in cells)
    assert query_warehouse(other, store, count, {"city": "x' OR '1' = '1"}).first().n == 0


def test_missing_warehouse_is_an_error(spark, out_root):
    with pytest.raises(LookupError, match="No warehouse"):
        query_warehouse(spark, TableStore(spark, out_root), "SELECT * FROM {market_gap}")


def test_listings_read_only_the_clicked_locations(spark, medium_dir, out_root):
    clicks = (*EXAMPLE_LISTINGS, ("BRIMSTEAD", "x' OR '1' = '1", ALL), ("NO SUCH CITY", ALL, ALL))  # made up for the test
    listing = dashboard_listings(spark, medium_dir, out_root, clicks)
    rows = listing.collect()
    assert [r.click for r in rows] == sorted(r.click for r in rows)
    staged = Inputs.load(spark, medium_dir).staged_feed()
    for number, click in enumerate(clicks, 1):
        direct = explore.listing_rows(staged, explore.selection_condition(*click)).collect()
        own = [tuple(r)[1:] for r in rows if r.click == number]
        assert normalized(own) == normalized(direct)
        dates = [r[7] for r in own]
        assert dates == sorted(dates, key=lambda day: day or dt.date.min, reverse=True)
    plan = listing._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "licence_feed" not in plan
    assert "PartitionFilters: [isnotnull(location_key" in plan or "PartitionFilters: [location_key" in plan


def test_probe_asks_the_stored_warehouse(spark, small_dir, out_root):
    with pytest.raises(LookupError, match="No warehouse"):
        market.warehouse_probe(spark, small_dir, out_root)
    market.build_warehouse(spark, small_dir, out_root)
    assert [tuple(r) for r in market.warehouse_probe(spark.newSession(), small_dir, out_root).collect()] == [(1,)]


def test_readers_never_see_half_a_build(spark, small_dir, medium_dir, out_root, monkeypatch):
    """A build that stops before its end, or a new dimension alone, leaves the stored warehouse whole."""
    market.build_warehouse(spark, small_dir, out_root)

    def stored_listing():
        tables = market.stored_warehouse(TableStore(spark, out_root))
        keyed = (tables[name] for name in ("fact_market_activity", "dim_locations", "dim_industries"))
        return normalized(explore.listing_from_warehouse(*keyed).collect())

    before = stored_listing()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(market.scoring, "market_gap_from_warehouse", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        market.build_warehouse(spark, medium_dir, out_root)
    market.dim_locations(spark, medium_dir, out_root)
    assert stored_listing() == before
