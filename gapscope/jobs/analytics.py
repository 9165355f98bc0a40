"""Approximate figures, entity resolution, hotspots, category prediction and the
incremental market refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from gapscope.config import DEFAULT_AS_OF
from gapscope.jobs.common import Inputs
from gapscope.jobs.staging import STAGED_ROWS_SQL
from gapscope.operators import clusters, entities, predict, scoring, sketches
from gapscope.operators.staging import kept_rows
from gapscope.operators.lookups import Classifier
from gapscope.plans import incremental
from gapscope.sources.landed import Landed
from gapscope.sources.store import TableStore, materialize


def approx_distinct_businesses_per_cell(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Distinct businesses per cell estimated with HyperLogLog++, next to exact record counts."""
    return sketches.approx_distinct_businesses_per_cell(Inputs.load(spark, landed_dir).staged_feed())


def approx_tenure_quantiles(spark: SparkSession, landed_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th-percentile licence age per city."""
    return sketches.approx_tenure_quantiles(Inputs.load(spark, landed_dir).staged_feed(), as_of)


def approx_top_naics_codes(spark: SparkSession, landed_dir: str, k: int = 10) -> DataFrame:
    """The most frequent industry codes from a one-pass frequent-items sketch."""
    return sketches.approx_top_codes(Landed(spark, landed_dir).licence_feed, k)


def business_entity_resolution(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Licences grouped into business entities through shared identifiers."""
    return entities.resolve_entities(Landed(spark, landed_dir).licence_feed)


def entity_market_gap(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Market-gap scores counting business entities instead of licence records:
    a cell's competitor count is the number of distinct entities (licences linked
    through shared identifiers or name and ZIP) among its staged records."""
    inputs = Inputs.load(spark, landed_dir)
    staged = kept_rows(inputs.assessed_feed(), inputs.classifier, keep=("record_id", "license_number"))
    resolved = entities.resolve_entities(inputs.landed.licence_feed).select("license_number", "entity_id")
    return scoring.score_cells(materialize(scoring.entity_cells(staged, resolved, inputs.city_profiles), "entity-cells"))


def hotspot_clusters(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Spatial concentrations of staged businesses within each city."""
    return clusters.hotspot_clusters(Inputs.load(spark, landed_dir).staged_feed())


def predict_category_from_description(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Categories for records with a missing or unusable code, learned from the
    names and descriptions of records whose code is usable."""
    landed = Landed(spark, landed_dir)
    return predict.predict_missing_categories(landed.licence_feed, Classifier.from_table(landed.naics_rules))


def incremental_warehouse_refresh(
    spark: SparkSession, landed_dir: str, output_root: str | None = None, max_batches: int | None = None
) -> DataFrame:
    """Fold newly landed primary batches into the market state, the dimensions
    (stable keys) and the fact table, and return the rescored market-gap table."""
    inputs = Inputs.load(spark, landed_dir)
    store = TableStore(spark, output_root, landed_dir)
    state = incremental.refresh(
        spark,
        inputs.landed.licence_feed,
        inputs.landed.feed_batches,
        inputs.cities,
        inputs.classifier,
        inputs.city_profiles,
        store,
        max_batches,
    )
    if state is None:
        return spark.createDataFrame([], _market_gap_schema(spark, landed_dir))
    return incremental.market_gap_from_state(state, inputs.city_profiles)


def _market_gap_schema(spark: SparkSession, landed_dir: str):
    from gapscope.jobs.market import market_gap

    return market_gap(spark, landed_dir).schema


# Expected results as SQL (DuckDB dialect) over the landed tables.
APPROX_DISTINCT_BUSINESSES_EXACT_SQL = f"""
SELECT city, zip_code, strategic_category, COUNT(*)::BIGINT AS record_count,
       COUNT(DISTINCT ubi)::BIGINT AS business_count
FROM ({STAGED_ROWS_SQL}) s GROUP BY city, zip_code, strategic_category
"""
