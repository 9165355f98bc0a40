"""Dashboard jobs: filter options, one selection's figures, and all selections.

The selection parameters default to the example selections the dashboard opens
with; pass others to explore different markets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from gapscope.config import ALL, DEFAULT_AS_OF
from gapscope.jobs.common import Inputs
from gapscope.jobs.market import MARKET_GAP_SQL
from gapscope.jobs.staging import STAGED_ROWS_SQL
from gapscope.operators import explore, scoring, tiles
from gapscope.operators.selection_trend import selection_trend
from gapscope.operators.staging import kept_rows
from gapscope.plans.resume import landed_manifest


def _gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    inputs = Inputs.load(spark, landed_dir)
    return scoring.market_gap_from_staged(inputs.staged_feed(), inputs.city_profiles, ordered=False)


def _activity(spark: SparkSession, landed_dir: str, as_of: _dt.date) -> DataFrame:
    inputs = Inputs.load(spark, landed_dir)
    return explore.cell_activity(inputs.staged_feed(), inputs.city_profiles, as_of)


def facet_cities(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Cities with at least one scored cell, sorted."""
    return explore.facet_cities(_gap(spark, landed_dir))


def facet_zip_codes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """ZIP options per city, sorted."""
    return explore.facet_zip_codes(_gap(spark, landed_dir))


def facet_categories(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Category options per city ('All' ZIPs) and per city and ZIP, sorted."""
    return explore.facet_categories(_gap(spark, landed_dir))


def business_listing(
    spark: SparkSession,
    landed_dir: str,
    city: str = "ALDERMOOR",
    zip_code: str = ALL,
    category: str = "Food & Drink",
) -> DataFrame:
    """Businesses behind one selection, newest licence first."""
    staged = Inputs.load(spark, landed_dir).staged_feed()
    return explore.newest_first(explore.listing_rows(staged, explore.selection_condition(city, zip_code, category)))


def business_directory(
    spark: SparkSession,
    landed_dir: str,
    city: str = "ALDERMOOR",
    zip_code: str = ALL,
    category: str = "Food & Drink",
) -> DataFrame:
    """The directory table of one selection: seven display columns, newest first."""
    staged = Inputs.load(spark, landed_dir).staged_feed()
    return explore.business_directory(explore.listing_rows(staged, explore.selection_condition(city, zip_code, category)))


def map_points(
    spark: SparkSession,
    landed_dir: str,
    city: str = "ALDERMOOR",
    zip_code: str = ALL,
    category: str = "Food & Drink",
) -> DataFrame:
    """Plottable points of one selection with their hover details."""
    staged = Inputs.load(spark, landed_dir).staged_feed()
    return explore.map_points(explore.listing_rows(staged, explore.selection_condition(city, zip_code, category)))


def map_tiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Businesses per map tile and category, from the whole region down to streets."""
    return tiles.map_tiles(Inputs.load(spark, landed_dir).staged_feed())


def map_center(
    spark: SparkSession,
    landed_dir: str,
    city: str = "ALDERMOOR",
    zip_code: str = ALL,
    category: str = "Food & Drink",
) -> DataFrame:
    """Mean position of one selection's plotted businesses."""
    return explore.map_center(map_points(spark, landed_dir, city, zip_code, category))


def selection_totals(
    spark: SparkSession, landed_dir: str, city: str = "VORNHOLT", zip_code: str = ALL, category: str = ALL
) -> DataFrame:
    """Raw totals over one selection's scored cells, before any defaults."""
    return explore.selection_totals(_gap(spark, landed_dir), city, zip_code, category)


def selection_kpis(
    spark: SparkSession,
    landed_dir: str,
    city: str = "BRIMSTEAD",
    zip_code: str = ALL,
    category: str = ALL,
    as_of: _dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Headline KPIs of one selection (no row when the selection is empty)."""
    scored = explore.scored_activity(_activity(spark, landed_dir, as_of))
    return explore.selection_kpis(scored, city, zip_code, category)


def all_selection_kpis(spark: SparkSession, landed_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """KPIs of every selection the filters can reach, in one job."""
    return explore.all_selection_kpis(explore.scored_activity(_activity(spark, landed_dir, as_of)))


def selection_trend_kpis(spark: SparkSession, landed_dir: str) -> DataFrame:
    """KPIs of every reachable selection as they stood after each landed batch."""
    inputs = Inputs.load(spark, landed_dir)
    staged = kept_rows(inputs.assessed_feed(), inputs.classifier, keep=("batch_id",))
    return selection_trend(staged, landed_manifest(inputs.landed.feed_batches), inputs.city_profiles)


def average_tenure(spark: SparkSession, landed_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean licence age in years per city, over fact rows with a start date."""
    return explore.average_tenure(_activity(spark, landed_dir, as_of))


def recent_entrants_per_cell(spark: SparkSession, landed_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each cell's competitors that opened in the year before ``as_of``."""
    return explore.recent_entrants(_activity(spark, landed_dir, as_of))


def top_opportunity_cells(spark: SparkSession, landed_dir: str, k: int = 5) -> DataFrame:
    """The k most promising cells of each category by opportunity score."""
    return explore.top_opportunity_cells(_gap(spark, landed_dir), k)


def city_market_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per city: ZIPs, cells, competitors and cells per gap status."""
    return explore.city_market_summary(_gap(spark, landed_dir))


def gap_status_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Cells and competitors per category and gap status."""
    return explore.gap_status_counts(_gap(spark, landed_dir))


def distinct_businesses_per_cell(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Exact distinct businesses (non-null ubi) per cell, next to the record count."""
    return explore.distinct_businesses_per_cell(Inputs.load(spark, landed_dir).staged_feed())


def shared_zip_codes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """ZIP codes staged under more than one city."""
    return explore.shared_zip_codes(Inputs.load(spark, landed_dir).staged_feed())


def industry_description_conflicts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Codes with several staged descriptions and the fact rows they produce."""
    return explore.industry_description_conflicts(Inputs.load(spark, landed_dir).staged_feed())


def city_category_mix(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Share of each business category among a city's staged records."""
    return explore.city_category_mix(Inputs.load(spark, landed_dir).staged_feed())


# Expected results as SQL (DuckDB dialect) over the landed tables.
def _with_gap(body: str) -> str:
    return f"WITH gap AS ({MARKET_GAP_SQL})\n{body}"


def _fact_sql(where: str = "") -> str:
    return f"""
WITH staged AS ({STAGED_ROWS_SQL}),
ind AS (SELECT DISTINCT naics_code, naics_description, strategic_category FROM staged)
SELECT s.business_name, s.naics_description, s.strategic_category, s.city, s.zip_code,
       s.latitude, s.longitude, CAST(s.open_date AS DATE) AS open_date, s.status
FROM staged s JOIN ind i
  ON s.naics_code IS NOT DISTINCT FROM i.naics_code AND s.strategic_category = i.strategic_category
{where}
"""


FACET_CITIES_SQL = _with_gap("SELECT DISTINCT city FROM gap ORDER BY city")
FACET_ZIP_CODES_SQL = _with_gap("SELECT DISTINCT city, zip_code FROM gap ORDER BY city, zip_code")
FACET_CATEGORIES_SQL = _with_gap(
    """SELECT * FROM (SELECT DISTINCT city, 'All' AS zip_code, strategic_category FROM gap
       UNION SELECT DISTINCT city, zip_code, strategic_category FROM gap) t
       ORDER BY city, zip_code, strategic_category"""
)
BUSINESS_LISTING_SQL = _fact_sql("WHERE s.city = 'ALDERMOOR' AND s.strategic_category = 'Food & Drink'")
MAP_POINTS_SQL = f"""
SELECT business_name, strategic_category, naics_description, city, zip_code, open_date, latitude, longitude
FROM ({BUSINESS_LISTING_SQL}) l WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""
MAP_CENTER_SQL = f"""
SELECT COUNT(*)::BIGINT AS point_count, AVG(latitude) AS latitude, AVG(longitude) AS longitude
FROM ({MAP_POINTS_SQL}) p HAVING COUNT(*) > 0
"""
SELECTION_TOTALS_SQL = _with_gap(
    """SELECT SUM(competitor_count)::BIGINT AS total_competitors,
              SUM(round(density_per_10k * 100.0)::BIGINT) / COUNT(density_per_10k) / 100.0 AS avg_density,
              SUM(round(opportunity_score * 10.0)::BIGINT) / COUNT(opportunity_score) / 10.0 AS avg_opportunity
       FROM gap WHERE city = 'VORNHOLT'"""
)

_TENURE_CELLS = f"""
WITH gap AS ({MARKET_GAP_SQL}),
fact AS ({_fact_sql()}),
tenure AS (
  SELECT city, zip_code, strategic_category, COUNT(open_date) AS dated,
         SUM(date_diff('day', open_date, DATE '2027-01-01')) AS days
  FROM fact GROUP BY city, zip_code, strategic_category
),
cells AS (SELECT g.*, t.dated, t.days FROM gap g JOIN tenure t USING (city, zip_code, strategic_category))
"""
_KPI_COLUMNS = """
       SUM(competitor_count)::BIGINT AS total_competitors,
       COALESCE(SUM(round(density_per_10k * 100.0)::BIGINT) / COUNT(density_per_10k) / 100.0, 0.0) AS avg_density,
       SUM(round(opportunity_score * 10.0)::BIGINT) / COUNT(opportunity_score) / 10.0 AS avg_opportunity,
       COALESCE(SUM(days) / NULLIF(SUM(dated), 0) / 365.25, 0.0) AS avg_tenure_years"""
_RATING = """CASE WHEN avg_opportunity >= 5000 THEN 'Excellent' WHEN avg_opportunity >= 1000 THEN 'Good'
            WHEN avg_opportunity >= 200 THEN 'Fair' ELSE 'Saturated' END AS opportunity_rating"""

MAP_TILES_SQL = f"""
WITH staged AS ({STAGED_ROWS_SQL}),
ind AS (SELECT DISTINCT naics_code, naics_description, strategic_category FROM staged),
points AS (
  SELECT s.latitude, s.longitude, i.strategic_category
  FROM staged s JOIN ind i
    ON s.naics_code IS NOT DISTINCT FROM i.naics_code AND s.strategic_category = i.strategic_category
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT zoom::INTEGER AS zoom, floor(pow(2, zoom) * (longitude + 180) / 360)::INTEGER AS tile_x,
       floor(pow(2, zoom) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2)::INTEGER AS tile_y,
       strategic_category, COUNT(*)::BIGINT AS business_count
FROM points CROSS JOIN range(8, 17) z(zoom) GROUP BY ALL
"""

SELECTION_KPIS_SQL = f"""{_TENURE_CELLS}
SELECT total_competitors, avg_density, avg_opportunity, avg_tenure_years, {_RATING}
FROM (SELECT {_KPI_COLUMNS}, COUNT(*) AS n FROM cells WHERE city = 'BRIMSTEAD') k
WHERE n > 0
"""
ALL_SELECTION_KPIS_SQL = f"""{_TENURE_CELLS}
SELECT city, zip_code, strategic_category, total_competitors, avg_density, avg_opportunity, avg_tenure_years, {_RATING}
FROM (
  SELECT city, COALESCE(zip_code, 'All') AS zip_code, COALESCE(strategic_category, 'All') AS strategic_category,
         {_KPI_COLUMNS}
  FROM cells
  GROUP BY GROUPING SETS ((city), (city, zip_code), (city, strategic_category), (city, zip_code, strategic_category))
) k
"""
AVERAGE_TENURE_SQL = f"""
WITH fact AS ({_fact_sql()})
SELECT city, COUNT(open_date)::BIGINT AS dated_count,
       COALESCE(SUM(date_diff('day', open_date, DATE '2027-01-01')) / NULLIF(COUNT(open_date), 0) / 365.25, 0.0)
         AS avg_tenure_years
FROM fact GROUP BY city
"""
RECENT_ENTRANTS_PER_CELL_SQL = f"""
WITH gap AS ({MARKET_GAP_SQL}), fact AS ({_fact_sql()}),
recent AS (
  SELECT city, zip_code, strategic_category,
         COUNT(*) FILTER (WHERE open_date >= DATE '2026-01-01' AND open_date < DATE '2027-01-01') AS r
  FROM fact GROUP BY city, zip_code, strategic_category
)
SELECT g.city, g.zip_code, g.strategic_category, g.competitor_count, r.r::BIGINT AS recent_count,
       r.r / g.competitor_count AS recent_share
FROM gap g JOIN recent r USING (city, zip_code, strategic_category)
"""
TOP_OPPORTUNITY_CELLS_SQL = _with_gap(
    """SELECT strategic_category, rank::INTEGER AS rank, city, zip_code, competitor_count, opportunity_score,
              msi_score, market_gap_status
       FROM (SELECT *, row_number() OVER (PARTITION BY strategic_category
                 ORDER BY opportunity_score DESC, competitor_count, city, zip_code) AS rank FROM gap) t
       WHERE rank <= 5"""
)
CITY_MARKET_SUMMARY_SQL = _with_gap(
    """SELECT city, MAX(estimated_population) AS estimated_population,
              COUNT(DISTINCT zip_code)::BIGINT AS zip_count, COUNT(*)::BIGINT AS cell_count,
              SUM(competitor_count)::BIGINT AS total_competitors,
              COUNT(*) FILTER (WHERE market_gap_status = 'High Opportunity')::BIGINT AS high_opportunity_cells,
              COUNT(*) FILTER (WHERE market_gap_status = 'Balanced Market')::BIGINT AS balanced_cells,
              COUNT(*) FILTER (WHERE market_gap_status = 'Highly Saturated')::BIGINT AS saturated_cells
       FROM gap GROUP BY city"""
)
GAP_STATUS_COUNTS_SQL = _with_gap(
    """SELECT strategic_category, market_gap_status, COUNT(*)::BIGINT AS cell_count,
              SUM(competitor_count)::BIGINT AS total_competitors
       FROM gap GROUP BY strategic_category, market_gap_status"""
)
DISTINCT_BUSINESSES_PER_CELL_SQL = f"""
SELECT city, zip_code, strategic_category, COUNT(*)::BIGINT AS record_count,
       COUNT(DISTINCT ubi)::BIGINT AS business_count
FROM ({STAGED_ROWS_SQL}) s GROUP BY city, zip_code, strategic_category
"""
SHARED_ZIP_CODES_SQL = f"""
SELECT zip_code, COUNT(DISTINCT city)::BIGINT AS city_count, list_sort(list_distinct(list(city))) AS cities
FROM ({STAGED_ROWS_SQL}) s GROUP BY zip_code HAVING COUNT(DISTINCT city) >= 2
"""
INDUSTRY_DESCRIPTION_CONFLICTS_SQL = f"""
SELECT naics_code, strategic_category, description_count, record_count, record_count * description_count AS fact_rows
FROM (
  SELECT naics_code, MAX(strategic_category) AS strategic_category,
         (COUNT(DISTINCT naics_description) + MAX(CASE WHEN naics_description IS NULL THEN 1 ELSE 0 END))::BIGINT
           AS description_count,
         COUNT(*)::BIGINT AS record_count
  FROM ({STAGED_ROWS_SQL}) s GROUP BY naics_code
) c WHERE description_count >= 2
"""

CITY_CATEGORY_MIX_SQL = f"""
SELECT city, strategic_category, COUNT(*)::BIGINT AS record_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY city) AS share
FROM ({STAGED_ROWS_SQL}) s GROUP BY city, strategic_category
"""

BUSINESS_DIRECTORY_SQL = f"""
SELECT business_name AS "Business Name", naics_description AS "NAICS Description",
       strategic_category AS "Category", city AS "City", zip_code AS "ZIP",
       open_date AS "License Date", status AS "Status"
FROM ({BUSINESS_LISTING_SQL}) l
"""
