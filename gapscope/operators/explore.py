"""Dashboard figures: filter options, selections, listings, map data and KPIs.

A *selection* is a city plus an optional ZIP and category (``"All"`` means no
condition).  Selections always filter already-scored cells, so regional averages
keep spanning every city.

Per-cell activity (listing rows, dated rows, summed tenure days, recent
entrants) is computed once alongside the competitor counts.  Because those are
plain sums, any selection's KPIs, and every reachable selection at once (grouping
sets), are aggregations over the small cell table rather than re-scans of the
records.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.config import ALL, BALANCED, DAYS_PER_YEAR, DEFAULT_AS_OF, HIGH_OPPORTUNITY, SATURATED
from gapscope.functions.dates import days_between
from gapscope.functions.scores import exact_mean, opportunity_rating
from gapscope.operators.scoring import CELL_KEY, cells_from_partials, score_cells
from gapscope.operators.warehouse import industry_rows, star_join
from gapscope.sources.store import materialize

LISTING_COLUMNS = [
    "business_name",
    "naics_description",
    "strategic_category",
    "city",
    "zip_code",
    "latitude",
    "longitude",
    "open_date",
    "status",
]


def selection_condition(city: str, zip_code: str = ALL, category: str = ALL) -> Column:
    cond = F.col("city") == F.lit(city)
    if zip_code != ALL:
        cond = cond & (F.col("zip_code") == F.lit(zip_code))
    if category != ALL:
        cond = cond & (F.col("strategic_category") == F.lit(category))
    return cond


# Filter options ---------------------------------------------------------------


def facet_cities(gap: DataFrame) -> DataFrame:
    return gap.select("city").distinct().orderBy("city")


def facet_zip_codes(gap: DataFrame) -> DataFrame:
    return gap.select("city", "zip_code").distinct().orderBy("city", "zip_code")


def facet_categories(gap: DataFrame) -> DataFrame:
    per_city = gap.select("city", F.lit(ALL).alias("zip_code"), "strategic_category")
    per_zip = gap.select("city", "zip_code", "strategic_category")
    return per_city.unionByName(per_zip).distinct().orderBy("city", "zip_code", "strategic_category")


# Listings and map -------------------------------------------------------------


def listing_rows(staged: DataFrame, selection: Column | None = None, match_description: bool = False) -> DataFrame:
    """Business listing rows: fact rows (industry fan-out included) without keys.

    The fan-out partners come from the distinct (code, description, category)
    rows of *all* staged records; the selection only filters the records.
    """
    industries = industry_rows(staged).select(
        F.col("naics_code").alias("_i_code"),
        F.col("naics_description").alias("_i_desc"),
        F.col("strategic_category").alias("_i_cat"),
    )
    records = staged if selection is None else staged.where(selection)
    cond = F.col("naics_code").eqNullSafe(F.col("_i_code")) & (F.col("strategic_category") == F.col("_i_cat"))
    if match_description:
        cond = cond & F.col("naics_description").eqNullSafe(F.col("_i_desc"))
    joined = records.join(industries, cond, "inner")
    return joined.select(
        "business_name",
        "naics_description",
        "strategic_category",
        "city",
        "zip_code",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("open_date").cast("date").alias("open_date"),
        "status",
    )


def listing_from_warehouse(
    fact: DataFrame, locations: DataFrame, industries: DataFrame, selection: Column | None = None
) -> DataFrame:
    """Business listing rows read from the written star schema: the fact's own
    fields, the category from the industry row, city and ZIP from the location."""
    joined = star_join(fact, locations, industries)
    if selection is not None:
        joined = joined.where(selection)
    return joined.select(*LISTING_COLUMNS)


def newest_first(listing: DataFrame) -> DataFrame:
    """Newest licence first, undated last; remaining ties broken so output repeats."""
    return listing.orderBy(
        F.desc_nulls_last("open_date"),
        F.asc_nulls_last("business_name"),
        F.asc_nulls_last("zip_code"),
        F.asc_nulls_last("naics_description"),
        F.asc_nulls_last("status"),
        F.asc_nulls_last("latitude"),
    )


DIRECTORY_LABELS = {
    "business_name": "Business Name",
    "naics_description": "NAICS Description",
    "strategic_category": "Category",
    "city": "City",
    "zip_code": "ZIP",
    "open_date": "License Date",
    "status": "Status",
}


def business_directory(listing: DataFrame) -> DataFrame:
    """The listing as a directory table with display column names, newest first."""
    return newest_first(listing).select(*[F.col(c).alias(label) for c, label in DIRECTORY_LABELS.items()])


def map_points(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "business_name",
        "strategic_category",
        "naics_description",
        "city",
        "zip_code",
        "open_date",
        "latitude",
        "longitude",
    )


def map_center(points: DataFrame) -> DataFrame:
    """One row (count and mean position) if there are points, else none."""
    return (
        points.agg(
            F.count(F.lit(1)).alias("point_count"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
        )
        .where(F.col("point_count") > 0)
    )


# Per-cell activity ------------------------------------------------------------


def activity_partials(staged: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staged rows reduced to (city, ZIP, code, description, category) sums."""
    days = days_between(as_of, F.col("open_date").cast("date"))
    recent_from = F.add_months(F.lit(as_of), -12)
    day = F.col("open_date").cast("date")
    recent = (day >= recent_from) & (day < F.lit(as_of))
    located = staged.where(F.col("city").isNotNull() & F.col("zip_code").isNotNull())
    return located.groupBy("city", "zip_code", "naics_code", "naics_description", "strategic_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("latitude").alias("_lat_sum"),
        F.sum("longitude").alias("_lon_sum"),
        F.count("open_date").alias("_dated"),
        F.sum(days).alias("_days"),
        F.count_if(recent).alias("_recent"),
    )


def cell_activity(
    staged: DataFrame,
    city_profiles: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
    match_description: bool = False,
) -> DataFrame:
    """Cells with competitor counts, population, centroid and fan-out-weighted
    listing figures: ``dated_rows``, ``tenure_days`` (summed whole days to
    ``as_of``) and ``recent_rows`` (opened in the year before ``as_of``)."""
    partials = materialize(activity_partials(staged, as_of), "activity-partials")
    sums = {"dated_rows": "_dated", "tenure_days": "_days", "recent_rows": "_recent"}
    return cells_from_partials(partials, city_profiles, match_description, sums)


def scored_activity(activity: DataFrame) -> DataFrame:
    """Market-gap scores with the activity columns carried along."""
    return score_cells(activity, ordered=False, carry=("dated_rows", "tenure_days", "recent_rows"))


# KPIs -------------------------------------------------------------------------


def _kpi_aggregates() -> list[Column]:
    tenure = F.sum("tenure_days") / F.sum("dated_rows") / F.lit(DAYS_PER_YEAR)
    return [
        F.sum("competitor_count").cast("long").alias("total_competitors"),
        F.coalesce(exact_mean(F.col("density_per_10k"), 2), F.lit(0.0)).alias("avg_density"),
        exact_mean(F.col("opportunity_score"), 1).alias("avg_opportunity"),
        F.coalesce(tenure, F.lit(0.0)).alias("avg_tenure_years"),
        F.count(F.lit(1)).alias("_cells"),
    ]


def selection_totals(gap: DataFrame, city: str, zip_code: str = ALL, category: str = ALL) -> DataFrame:
    """Raw totals of one selection's cells; always one row, nulls when empty."""
    return gap.where(selection_condition(city, zip_code, category)).agg(
        F.sum("competitor_count").cast("long").alias("total_competitors"),
        exact_mean(F.col("density_per_10k"), 2).alias("avg_density"),
        exact_mean(F.col("opportunity_score"), 1).alias("avg_opportunity"),
    )


def selection_kpis(scored: DataFrame, city: str, zip_code: str = ALL, category: str = ALL) -> DataFrame:
    """Headline KPIs of one selection: one row, or none when it has no cells.

    ``scored`` is :func:`scored_activity`.  Every scored cell has at least one
    listing row, so a selection with cells also has a listing.
    """
    kpis = scored.where(selection_condition(city, zip_code, category)).agg(*_kpi_aggregates())
    return kpis.where(F.col("_cells") > 0).select(
        "total_competitors",
        "avg_density",
        "avg_opportunity",
        "avg_tenure_years",
        opportunity_rating(F.col("avg_opportunity")).alias("opportunity_rating"),
    )


def all_selection_kpis(scored: DataFrame) -> DataFrame:
    """KPIs of every selection the filters can reach, in one grouping-sets pass:
    (city), (city, ZIP), (city, category) and (city, ZIP, category)."""
    sets = [
        [F.col("city")],
        [F.col("city"), F.col("zip_code")],
        [F.col("city"), F.col("strategic_category")],
        [F.col("city"), F.col("zip_code"), F.col("strategic_category")],
    ]
    grouped = scored.groupingSets(sets, "city", "zip_code", "strategic_category").agg(
        *_kpi_aggregates(),
        F.grouping("zip_code").alias("_all_zip"),
        F.grouping("strategic_category").alias("_all_cat"),
    )
    return grouped.select(
        "city",
        F.when(F.col("_all_zip") == 1, F.lit(ALL)).otherwise(F.col("zip_code")).alias("zip_code"),
        F.when(F.col("_all_cat") == 1, F.lit(ALL)).otherwise(F.col("strategic_category")).alias(
            "strategic_category"
        ),
        "total_competitors",
        "avg_density",
        "avg_opportunity",
        "avg_tenure_years",
        opportunity_rating(F.col("avg_opportunity")).alias("opportunity_rating"),
    )


def average_tenure(activity: DataFrame) -> DataFrame:
    """Per city: dated listing rows and their mean age in years (0.0 if none)."""
    return activity.groupBy("city").agg(
        F.sum("dated_rows").cast("long").alias("dated_count"),
        F.coalesce(F.sum("tenure_days") / F.sum("dated_rows") / F.lit(DAYS_PER_YEAR), F.lit(0.0)).alias(
            "avg_tenure_years"
        ),
    )


def recent_entrants(activity: DataFrame) -> DataFrame:
    return activity.select(
        *CELL_KEY,
        "competitor_count",
        F.col("recent_rows").alias("recent_count"),
        (F.col("recent_rows") / F.col("competitor_count")).alias("recent_share"),
    )


# Cell reports -----------------------------------------------------------------


def top_opportunity_cells(gap: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best cells per category by opportunity score."""
    w = Window.partitionBy("strategic_category").orderBy(
        F.desc("opportunity_score"), F.asc("competitor_count"), F.asc("city"), F.asc("zip_code")
    )
    return (
        gap.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "strategic_category",
            "rank",
            "city",
            "zip_code",
            "competitor_count",
            "opportunity_score",
            "msi_score",
            "market_gap_status",
        )
    )


def city_market_summary(gap: DataFrame) -> DataFrame:
    status = F.col("market_gap_status")
    return gap.groupBy("city").agg(
        F.max("estimated_population").alias("estimated_population"),
        F.count_distinct("zip_code").alias("zip_count"),
        F.count(F.lit(1)).alias("cell_count"),
        F.sum("competitor_count").cast("long").alias("total_competitors"),
        F.count_if(status == HIGH_OPPORTUNITY).alias("high_opportunity_cells"),
        F.count_if(status == BALANCED).alias("balanced_cells"),
        F.count_if(status == SATURATED).alias("saturated_cells"),
    )


def gap_status_counts(gap: DataFrame) -> DataFrame:
    return gap.groupBy("strategic_category", "market_gap_status").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.sum("competitor_count").cast("long").alias("total_competitors"),
    )


def distinct_businesses_per_cell(staged: DataFrame) -> DataFrame:
    return staged.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("ubi").alias("business_count"),
    )


def shared_zip_codes(staged: DataFrame) -> DataFrame:
    """ZIPs staged under two or more cities.  ``collect_set`` is bounded by the
    number of cities sharing one ZIP and deduplicates map-side."""
    return (
        staged.groupBy("zip_code")
        .agg(F.count_distinct("city").alias("city_count"), F.sort_array(F.collect_set("city")).alias("cities"))
        .where(F.col("city_count") >= 2)
    )


def industry_description_conflicts(staged: DataFrame) -> DataFrame:
    """Codes staged with several descriptions (null is one), with the fact rows
    they produce: records x descriptions."""
    per_code = staged.groupBy("naics_code").agg(
        F.max("strategic_category").alias("strategic_category"),
        (
            F.count_distinct("naics_description")
            + F.max(F.col("naics_description").isNull().cast("int"))
        ).alias("description_count"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return per_code.where(F.col("description_count") >= 2).select(
        "naics_code",
        "strategic_category",
        F.col("description_count").cast("long").alias("description_count"),
        "record_count",
        (F.col("record_count") * F.col("description_count")).cast("long").alias("fact_rows"),
    )


def city_category_mix(staged: DataFrame) -> DataFrame:
    """Each category's share of a city's staged records."""
    counts = staged.groupBy("city", "strategic_category").agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy("city"))
    return counts.select("city", "strategic_category", "record_count", (F.col("record_count") / total).alias("share"))
