"""Star schema over staged records: two dimensions and one fact table.

* ``dim_locations``: one row per staged (city, ZIP) with the whole city's
  population (0 when unknown) and the mean position of the pair's records; keys
  follow (city, ZIP) order.
* ``dim_industries``: one row per distinct (code, description, category), null
  equal to null; keys follow that order with nulls last, by code point.
* ``fact_market_activity``: each staged record joined to its location and to
  *every* industry row with the same code and category.  A code staged with k
  descriptions therefore repeats its records k times; market scores count that
  fan-out.  ``match_description=True`` joins on the description too, giving one
  fact row per record.

Both dimensions are small (bounded by distinct keys, not by records), so Spark's
size-based planning broadcasts them into the fact join; the fact itself is only
shuffled once, to lay it out by location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.operators.keys import number_rows
from gapscope.operators.lookups import population_lookup

DIM_LOCATION_COLUMNS = [
    "location_key",
    "city",
    "zip_code",
    "estimated_population",
    "centroid_lat",
    "centroid_lon",
]
DIM_INDUSTRY_COLUMNS = ["industry_key", "naics_code", "naics_description", "strategic_category"]
FACT_COLUMNS = [
    "fact_key",
    "ubi",
    "location_key",
    "industry_key",
    "business_name",
    "naics_description",
    "latitude",
    "longitude",
    "open_date",
    "status",
]


def location_rows(staged: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """Unkeyed location dimension: (city, ZIP) with population and centroid."""
    located = staged.where(F.col("city").isNotNull() & F.col("zip_code").isNotNull())
    pairs = located.groupBy("city", "zip_code").agg(
        F.avg("latitude").alias("centroid_lat"), F.avg("longitude").alias("centroid_lon")
    )
    pops = population_lookup(city_profiles)
    return pairs.join(pops, F.col("city") == F.col("_pop_city"), "left").select(
        "city",
        "zip_code",
        F.coalesce(F.col("_pop"), F.lit(0)).cast("int").alias("estimated_population"),
        "centroid_lat",
        "centroid_lon",
    )


def dim_locations(staged: DataFrame, city_profiles: DataFrame) -> DataFrame:
    keyed = number_rows(
        location_rows(staged, city_profiles),
        "location_key",
        order_by=[F.asc_nulls_last("city"), F.asc_nulls_last("zip_code")],
    )
    return keyed.select(*DIM_LOCATION_COLUMNS)


def industry_rows(staged: DataFrame) -> DataFrame:
    return staged.select("naics_code", "naics_description", "strategic_category").distinct()


def dim_industries(staged: DataFrame) -> DataFrame:
    keyed = number_rows(
        industry_rows(staged),
        "industry_key",
        order_by=[
            F.asc_nulls_last("naics_code"),
            F.asc_nulls_last("naics_description"),
            F.asc_nulls_last("strategic_category"),
        ],
    )
    return keyed.select(*DIM_INDUSTRY_COLUMNS)


def fact_rows(
    staged: DataFrame,
    locations: DataFrame,
    industries: DataFrame,
    match_description: bool = False,
) -> DataFrame:
    """Unkeyed fact rows: staged records with their location and industry keys."""
    loc = locations.select(
        "location_key", F.col("city").alias("_loc_city"), F.col("zip_code").alias("_loc_zip")
    )
    ind = industries.select(
        "industry_key",
        F.col("naics_code").alias("_ind_code"),
        F.col("naics_description").alias("_ind_desc"),
        F.col("strategic_category").alias("_ind_cat"),
    )
    industry_match = F.col("naics_code").eqNullSafe(F.col("_ind_code")) & F.col(
        "strategic_category"
    ).eqNullSafe(F.col("_ind_cat"))
    if match_description:
        industry_match = industry_match & F.col("naics_description").eqNullSafe(F.col("_ind_desc"))
    joined = staged.join(
        loc, (F.col("city") == F.col("_loc_city")) & (F.col("zip_code") == F.col("_loc_zip")), "inner"
    ).join(ind, industry_match, "inner")
    return joined.select(
        "ubi",
        "location_key",
        "industry_key",
        "business_name",
        "naics_description",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("open_date").cast("date").alias("open_date"),
        "status",
    )


def fact_market_activity(
    staged: DataFrame, locations: DataFrame, industries: DataFrame, match_description: bool = False
) -> DataFrame:
    """Keyed fact.  ``locations`` and ``industries`` should be written tables; Spark
    broadcasts them when their files are small enough.

    Rows are numbered by location, so each task holds few locations; a hot one is spread
    over several tasks by the hash of its rows.
    """
    rows = fact_rows(staged, locations, industries, match_description)
    spread = F.xxhash64(*(F.col(c) for c in rows.columns))
    return number_rows(rows, "fact_key", order_by=[F.asc("location_key"), spread]).select(*FACT_COLUMNS)


def star_join(fact: DataFrame, locations: DataFrame, industries: DataFrame) -> DataFrame:
    """Fact rows with their location's city/ZIP and industry's category."""
    loc = locations.select("location_key", "city", "zip_code")
    ind = industries.select("industry_key", "strategic_category")
    return fact.join(loc, "location_key").join(ind, "industry_key")
