"""Market cells and their saturation, opportunity and density scores.

A *cell* is an observed (city, ZIP, category) with at least one fact row.  Its
competitor count is its number of fact rows, industry fan-out included.  The
regional average of a category is the mean count over all its cells in all
cities, so selections filter the scored cells, never the other way round.

Two equivalent ways to get the cells:

* :func:`cells_from_warehouse` reads the written fact and dimensions, first
  reducing the fact to counts per (location key, industry key) with map-side
  partial aggregation, so only one row per key pair and task crosses the network.
* :func:`cells_from_staged` skips the fact entirely: staged rows are reduced in
  one shuffle to (city, ZIP, code, description, category) counts and position
  sums, which are written once.  The fan-out factor k (descriptions per code and
  category) is derived from that small table.  count x k equals the fact's row count.

Everything after the first aggregation works on tables bounded by the number of
distinct keys, not by the number of records.  Totals over a code, a location or a
category are aggregated and joined back, so no task has to hold one key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.scores import (
    density_per_10k,
    gap_status,
    msi_score,
    opportunity_score,
    rnd,
    saturation_ratio,
)
from gapscope.operators.lookups import population_lookup
from gapscope.sources.store import materialize

CELL_KEY = ["city", "zip_code", "strategic_category"]
CELL_COLUMNS = [
    "city",
    "zip_code",
    "strategic_category",
    "competitor_count",
    "estimated_population",
    "latitude",
    "longitude",
]
MARKET_GAP_COLUMNS = [
    "city",
    "zip_code",
    "strategic_category",
    "competitor_count",
    "estimated_population",
    "regional_avg_count",
    "msi_score",
    "opportunity_score",
    "density_per_10k",
    "market_gap_status",
    "latitude",
    "longitude",
]


def cells_from_warehouse(fact: DataFrame, locations: DataFrame, industries: DataFrame) -> DataFrame:
    pairs = fact.groupBy("location_key", "industry_key").agg(F.count(F.lit(1)).alias("_n"))
    ind = industries.select("industry_key", "strategic_category")
    per_location = pairs.join(ind, "industry_key").groupBy("location_key", "strategic_category").agg(
        F.sum("_n").alias("competitor_count")
    )
    loc = locations.select(
        "location_key",
        "city",
        "zip_code",
        "estimated_population",
        F.col("centroid_lat").alias("latitude"),
        F.col("centroid_lon").alias("longitude"),
    )
    return per_location.join(loc, "location_key").select(*CELL_COLUMNS)


def cell_partials(staged: DataFrame) -> DataFrame:
    """Staged rows reduced to one row per (city, ZIP, code, description, category)."""
    located = staged.where(F.col("city").isNotNull() & F.col("zip_code").isNotNull())
    return located.groupBy(
        "city", "zip_code", "naics_code", "naics_description", "strategic_category"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("latitude").alias("_lat_sum"),
        F.sum("longitude").alias("_lon_sum"),
    )


def with_fan_out(partials: DataFrame, match_description: bool = False) -> DataFrame:
    """Partials with ``_k``, the number of fact rows each staged row produces: the
    number of distinct descriptions staged for its (code, category), null
    counting as one description.
    """
    if match_description:
        return partials.withColumn("_k", F.lit(1).cast("long"))
    described = partials.select("naics_code", "strategic_category", "naics_description").distinct()
    counts = described.groupBy(F.col("naics_code").alias("_code"), F.col("strategic_category").alias("_category")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    same = F.col("naics_code").eqNullSafe(F.col("_code")) & (F.col("strategic_category") == F.col("_category"))
    return partials.join(counts, same).drop("_code", "_category")


def cells_from_partials(
    partials: DataFrame, city_profiles: DataFrame, match_description: bool = False, more: dict[str, str] | None = None
) -> DataFrame:
    """Cells with competitor count, population and centroid from a written table of partials.

    ``more`` names further sums that count with the fan-out: result column to partial column.
    """
    more = more or {}
    counts = with_fan_out(partials, match_description).groupBy(*CELL_KEY).agg(
        F.sum(F.col("_n") * F.col("_k")).cast("long").alias("competitor_count"),
        *(F.sum(F.col(part) * F.col("_k")).cast("long").alias(name) for name, part in more.items()),
    )
    centroids = partials.groupBy("city", "zip_code").agg(
        (F.sum("_lat_sum") / F.sum("_n")).alias("latitude"), (F.sum("_lon_sum") / F.sum("_n")).alias("longitude")
    )
    pops = population_lookup(city_profiles)
    return (
        counts.join(centroids, ["city", "zip_code"])
        .join(pops, F.col("city") == F.col("_pop_city"), "left")
        .select(
            *CELL_KEY,
            "competitor_count",
            F.coalesce(F.col("_pop"), F.lit(0)).cast("int").alias("estimated_population"),
            "latitude",
            "longitude",
            *more,
        )
    )


def cells_from_staged(
    staged: DataFrame, city_profiles: DataFrame, match_description: bool = False
) -> DataFrame:
    return cells_from_partials(materialize(cell_partials(staged), "cell-partials"), city_profiles, match_description)


def entity_cells(staged: DataFrame, resolved: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """Cells whose competitor count is the number of distinct business entities.

    ``staged`` carries ``license_number``; ``resolved`` maps it to ``entity_id``.
    Location centroids are still the mean position of all the location's staged
    records.  Both follow from one table of sums per cell and entity, so the records
    are staged once, and a dominant entity is reduced map-side.
    """
    located = staged.where(F.col("city").isNotNull() & F.col("zip_code").isNotNull())
    with_entity = located.join(resolved, "license_number", "left").withColumn(
        "_entity", F.coalesce(F.col("entity_id"), F.col("license_number"))
    )
    sums = with_entity.groupBy(*CELL_KEY, "_entity").agg(
        F.count("latitude").alias("_n"), F.sum("latitude").alias("_lat"), F.sum("longitude").alias("_lon")
    )
    sums = materialize(sums, "entity-sums")
    counts = sums.groupBy(*CELL_KEY).agg(F.count("_entity").alias("competitor_count"))
    centroids = sums.groupBy("city", "zip_code").agg(
        F.try_divide(F.sum("_lat"), F.sum("_n")).alias("latitude"), F.try_divide(F.sum("_lon"), F.sum("_n")).alias("longitude")
    )
    pops = population_lookup(city_profiles)
    return (
        counts.join(centroids, ["city", "zip_code"])
        .join(pops, F.col("city") == F.col("_pop_city"), "left")
        .select(
            *CELL_KEY,
            "competitor_count",
            F.coalesce(F.col("_pop"), F.lit(0)).cast("int").alias("estimated_population"),
            "latitude",
            "longitude",
        )
    )


def regional_averages(cells: DataFrame) -> DataFrame:
    return cells.groupBy("strategic_category").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.avg("competitor_count").alias("regional_avg_count"),
    )


def score_cells(cells: DataFrame, ordered: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """The scored market-gap table from cells (plus any ``carry`` columns).

    The cells are read twice, for the averages and for the scores, so they should come
    from a written table.
    """
    n = F.col("competitor_count")
    pop = F.col("estimated_population")
    avg = F.col("_avg")
    ratio = saturation_ratio(n, avg)
    averages = regional_averages(cells).select("strategic_category", F.col("regional_avg_count").alias("_avg"))
    scored = cells.join(averages, "strategic_category").select(
        "city",
        "zip_code",
        "strategic_category",
        n.cast("long").alias("competitor_count"),
        pop.cast("int").alias("estimated_population"),
        rnd(avg, 2).alias("regional_avg_count"),
        msi_score(n, avg).alias("msi_score"),
        opportunity_score(pop, n).alias("opportunity_score"),
        density_per_10k(n, pop).alias("density_per_10k"),
        gap_status(ratio).alias("market_gap_status"),
        "latitude",
        "longitude",
        *carry,
    )
    if ordered:
        scored = scored.orderBy("city", "zip_code", "strategic_category")
    return scored


def market_gap_from_staged(
    staged: DataFrame, city_profiles: DataFrame, match_description: bool = False, ordered: bool = True
) -> DataFrame:
    return score_cells(cells_from_staged(staged, city_profiles, match_description), ordered)


def market_gap_from_warehouse(
    fact: DataFrame, locations: DataFrame, industries: DataFrame, ordered: bool = True
) -> DataFrame:
    return score_cells(materialize(cells_from_warehouse(fact, locations, industries), "cells"), ordered)


def zip_population_scores(cells: DataFrame, zip_profiles: DataFrame) -> DataFrame:
    """Opportunity and density of each (ZIP, category) against the ZIP's own residents.

    Competitors in all cities that share a ZIP count together, as its residents do.
    """
    counts = cells.groupBy("zip_code", "strategic_category").agg(F.sum("competitor_count").alias("competitor_count"))
    n, pop = F.col("competitor_count"), F.coalesce("population", F.lit(0))
    return counts.join(zip_profiles.select("zip_code", "population"), "zip_code", "left").select(
        "zip_code",
        "strategic_category",
        "competitor_count",
        pop.cast("int").alias("zip_population"),
        opportunity_score(pop, n).alias("opportunity_score"),
        density_per_10k(n, pop).alias("density_per_10k"),
    )
