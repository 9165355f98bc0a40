"""Warehouse and market-gap jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.jobs.common import Inputs, log, staged_active
from gapscope.jobs.staging import STAGED_ROWS_SQL, STAGING_TABLE, write_staging
from gapscope.operators import scoring, warehouse
from gapscope.sources.store import TableStore, publish_view, scratch_scope

MARKET_GAP_VIEW = "market_gap"
# The stored tables that belong together, published at once.
WAREHOUSE = "warehouse"


def market_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Flagship: every observed (city, ZIP, category) cell scored against its
    category's regional average, ordered by city, ZIP and category."""
    inputs = Inputs.load(spark, landed_dir)
    return scoring.market_gap_from_staged(inputs.staged_feed(), inputs.city_profiles)


def market_gap_matched_descriptions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Market gap with each staged record counted once (industries matched on
    description too, so no fan-out)."""
    inputs = Inputs.load(spark, landed_dir)
    return scoring.market_gap_from_staged(inputs.staged_feed(), inputs.city_profiles, match_description=True)


def active_market_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Market gap over ACTIVE licences only: dimensions, fan-out and averages all
    recomputed on that subset."""
    inputs = Inputs.load(spark, landed_dir)
    return scoring.market_gap_from_staged(staged_active(inputs.staged_feed()), inputs.city_profiles)


def competitor_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Competitors per observed cell (fan-out included) with population and centroid."""
    inputs = Inputs.load(spark, landed_dir)
    return scoring.cells_from_staged(inputs.staged_feed(), inputs.city_profiles)


def regional_averages(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Unrounded mean competitor count per category over all observed cells."""
    inputs = Inputs.load(spark, landed_dir)
    return scoring.regional_averages(scoring.cells_from_staged(inputs.staged_feed(), inputs.city_profiles))


def zip_population_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Opportunity and density of each ZIP code and category against the ZIP's residents."""
    inputs = Inputs.load(spark, landed_dir)
    cells = scoring.cells_from_staged(inputs.staged_feed(), inputs.city_profiles)
    return scoring.zip_population_scores(cells, inputs.landed.table("zip_profiles"))


def dim_locations(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Location dimension, written as table dim_locations."""
    inputs = Inputs.load(spark, landed_dir)
    with scratch_scope(spark):
        dim = warehouse.dim_locations(inputs.staged_feed(), inputs.city_profiles)
        return TableStore(spark, output_root, landed_dir).replace("dim_locations", dim)


def dim_industries(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Industry dimension, written as table dim_industries."""
    inputs = Inputs.load(spark, landed_dir)
    with scratch_scope(spark):
        dim = warehouse.dim_industries(inputs.staged_feed())
        return TableStore(spark, output_root, landed_dir).replace("dim_industries", dim)


def fact_market_activity(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Keyed fact table (with industry fan-out), written as table fact_market_activity."""
    inputs = Inputs.load(spark, landed_dir)
    store = TableStore(spark, output_root, landed_dir)
    write_staging(spark, inputs, store)
    return build_warehouse_from_staging(spark, store, inputs.city_profiles)["fact_market_activity"]


def build_warehouse_from_staging(spark: SparkSession, store: TableStore, city_profiles: DataFrame) -> dict[str, DataFrame]:
    """Rebuild both dimensions, the fact and the scores from the written staging table.

    The four tables become readable together (:func:`stored_warehouse`) when all are
    written.  Every object is replaced, so a rerun never adds to an earlier build.
    """
    staged = store.read(STAGING_TABLE)
    versions: dict[str, list[str]] = {}

    def keep(name: str, rows: DataFrame, layout: tuple[str, ...] = ()) -> DataFrame:
        versions[name] = [store.put(name, rows, layout)]
        return store.read_versions(name, versions[name])

    with scratch_scope(spark):
        locations = keep("dim_locations", warehouse.dim_locations(staged, city_profiles))
        industries = keep("dim_industries", warehouse.dim_industries(staged))
        # A selection of the dashboard reads only the folders of its locations.
        fact = keep(
            "fact_market_activity", warehouse.fact_market_activity(staged, locations, industries), ("location_key",)
        )
        keep(MARKET_GAP_VIEW, scoring.market_gap_from_warehouse(fact, locations, industries))
    store.publish(WAREHOUSE, versions)
    tables = stored_warehouse(store)
    publish_view(MARKET_GAP_VIEW, tables[MARKET_GAP_VIEW])
    return tables


def stored_warehouse(store: TableStore) -> dict[str, DataFrame]:
    """The four tables of the last complete build, by name; raises if there is none."""
    return store.read_release(WAREHOUSE)


def _size_report(spark: SparkSession, objects: dict[str, DataFrame], name_col: str) -> DataFrame:
    counts = []
    for name, df in objects.items():
        n = df.count()
        log.info("%s -> %d rows", name, n)
        counts.append((name, n))
    return spark.createDataFrame(counts, f"{name_col} string, row_count bigint")


def build_warehouse(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Stage the feed, rebuild the star schema and the market-gap view, and report
    each object's row count."""
    inputs = Inputs.load(spark, landed_dir)
    store = TableStore(spark, output_root, landed_dir)
    write_staging(spark, inputs, store)
    objects = build_warehouse_from_staging(spark, store, inputs.city_profiles)
    return _size_report(spark, objects, "table_name")


def full_refresh(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Stage, then rebuild the warehouse once staging has finished; report sizes of
    staging and of every warehouse object."""
    inputs = Inputs.load(spark, landed_dir)
    store = TableStore(spark, output_root, landed_dir)
    staged, report = write_staging(spark, inputs, store)
    objects = {"staging": staged}
    objects.update(build_warehouse_from_staging(spark, store, inputs.city_profiles))
    sizes = {"staging": report.kept}
    for name, df in objects.items():
        if name not in sizes:
            sizes[name] = df.count()
        log.info("%s -> %d rows", name, sizes[name])
    return spark.createDataFrame(list(sizes.items()), "object string, row_count bigint")


def warehouse_probe(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Check that the stored scores are readable and not empty: one row (ready = 1) if
    they have rows, none if they are empty.  A warehouse that was never built is an error."""
    scores = stored_warehouse(TableStore(spark, output_root, landed_dir))[MARKET_GAP_VIEW]
    return scores.select(F.lit(1).cast("int").alias("ready")).limit(1)


# Expected results as SQL (DuckDB dialect) over the landed tables, built on the staged rows.
def _market_sql(staged_sql: str, match_description: bool = False) -> str:
    desc_match = " AND s.naics_description IS NOT DISTINCT FROM i.naics_description" if match_description else ""
    return f"""
WITH staged AS ({staged_sql}),
ind AS (SELECT DISTINCT naics_code, naics_description, strategic_category FROM staged),
fact AS (
  SELECT s.city, s.zip_code, i.strategic_category
  FROM staged s JOIN ind i
    ON s.naics_code IS NOT DISTINCT FROM i.naics_code
   AND s.strategic_category = i.strategic_category{desc_match}
),
loc AS (SELECT city, zip_code, AVG(latitude) AS lat, AVG(longitude) AS lon FROM staged GROUP BY city, zip_code),
cells AS (SELECT city, zip_code, strategic_category, COUNT(*) AS n FROM fact GROUP BY city, zip_code, strategic_category),
scored AS (
  SELECT c.city, c.zip_code, c.strategic_category, c.n,
         COALESCE(p.population, 0) AS pop, l.lat, l.lon,
         AVG(c.n) OVER (PARTITION BY c.strategic_category) AS avg
  FROM cells c JOIN loc l ON l.city = c.city AND l.zip_code = c.zip_code
  LEFT JOIN city_profiles p ON p.city = c.city
)
SELECT city, zip_code, strategic_category,
       n::BIGINT AS competitor_count,
       pop::INTEGER AS estimated_population,
       round(avg * 100.0) / 100.0 AS regional_avg_count,
       round(n::DOUBLE / NULLIF(avg, 0) * 1000.0) / 1000.0 AS msi_score,
       round(pop::DOUBLE / (n + 1)::DOUBLE * 10.0) / 10.0 AS opportunity_score,
       round(n::DOUBLE / NULLIF(pop, 0)::DOUBLE * 10000.0 * 100.0) / 100.0 AS density_per_10k,
       CASE WHEN n::DOUBLE / NULLIF(avg, 0) < 0.8 THEN 'High Opportunity'
            WHEN n::DOUBLE / NULLIF(avg, 0) <= 1.2 THEN 'Balanced Market'
            ELSE 'Highly Saturated' END AS market_gap_status,
       lat AS latitude, lon AS longitude
FROM scored
ORDER BY city, zip_code, strategic_category
"""


MARKET_GAP_SQL = _market_sql(STAGED_ROWS_SQL)
MARKET_GAP_MATCHED_DESCRIPTIONS_SQL = _market_sql(STAGED_ROWS_SQL, match_description=True)
ACTIVE_MARKET_GAP_SQL = _market_sql(f"SELECT * FROM ({STAGED_ROWS_SQL}) a WHERE status = 'ACTIVE'")

COMPETITOR_COUNTS_SQL = f"""
SELECT city, zip_code, strategic_category, competitor_count, estimated_population, latitude, longitude
FROM ({MARKET_GAP_SQL}) g
"""

REGIONAL_AVERAGES_SQL = f"""
SELECT strategic_category, COUNT(*)::BIGINT AS cell_count, AVG(competitor_count) AS regional_avg_count
FROM ({MARKET_GAP_SQL}) g
GROUP BY strategic_category
"""

ZIP_POPULATION_SCORES_SQL = f"""
WITH n AS (
  SELECT zip_code, strategic_category, SUM(competitor_count)::BIGINT AS competitor_count
  FROM ({MARKET_GAP_SQL}) g GROUP BY zip_code, strategic_category
)
SELECT n.zip_code, strategic_category, competitor_count, COALESCE(z.population, 0)::INTEGER AS zip_population,
       round(COALESCE(z.population, 0)::DOUBLE / (competitor_count + 1)::DOUBLE * 10.0) / 10.0 AS opportunity_score,
       round(competitor_count::DOUBLE / NULLIF(z.population, 0)::DOUBLE * 10000.0 * 100.0) / 100.0 AS density_per_10k
FROM n LEFT JOIN zip_profiles z ON z.zip_code = n.zip_code
"""
