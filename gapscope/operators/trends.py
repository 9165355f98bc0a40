"""Markets and licences over time, each licence counted once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.config import DAYS_PER_YEAR, DEFAULT_AS_OF
from gapscope.functions.dates import days_between, parse_open_timestamp, utc_date
from gapscope.functions.scores import (
    density_per_10k,
    gap_status,
    msi_score,
    opportunity_score,
    rnd,
    saturation_ratio,
)
from gapscope.functions.text import clean_zip, strip, upper_strip
from gapscope.operators.history import in_scope_current, version_rank
from gapscope.operators.lookups import Classifier, population_lookup
from gapscope.operators.scoring import CELL_KEY
from gapscope.sources.store import materialize


def dated_licences(feed: DataFrame, city_profiles: DataFrame, classifier: Classifier, *more: Column) -> DataFrame:
    """Licences of in-scope cities with an opening date, at their newest version.

    ``more`` are aggregates over all versions of a licence.
    """
    newest = F.max_by(F.struct("city", "zip", "naics_code", "license_start_date"), version_rank())
    licences = feed.groupBy("license_number").agg(newest.alias("_newest"), *more)
    cleaned = licences.select(
        "*",
        upper_strip("_newest.city").alias("city"),
        clean_zip("_newest.zip").alias("zip_code"),
        strip("_newest.naics_code").alias("naics_code"),
        parse_open_timestamp("_newest.license_start_date").cast("date").alias("open_date"),
    ).where("open_date IS NOT NULL")
    return classifier.classify(in_scope_current(cleaned, city_profiles), "naics_code").drop("_newest")


def market_gap_by_month(licences: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """Scores of every cell for each month in which one of its licences started.

    The regional average of a month covers all cells that have a licence by then.
    """
    opened = (
        licences.where("zip_code IS NOT NULL")
        .groupBy(F.trunc("open_date", "month").alias("open_month"), *CELL_KEY)
        .agg(F.count(F.lit(1)).alias("opened_count"))
    )
    by_cell = Window.partitionBy(*CELL_KEY).orderBy("open_month")
    cells = opened.select(
        "*",
        F.sum("opened_count").over(by_cell).alias("competitor_count"),
        (F.row_number().over(by_cell) == 1).cast("int").alias("_new_cell"),
    )
    # One row per category and month, so a category's window stays small.
    by_category = Window.partitionBy("strategic_category").orderBy("open_month")
    averages = (
        cells.groupBy("strategic_category", "open_month")
        .agg(F.sum("opened_count").alias("_opened"), F.sum("_new_cell").alias("_cells"))
        .select(
            "strategic_category",
            "open_month",
            (F.sum("_opened").over(by_category) / F.sum("_cells").over(by_category)).alias("_avg"),
        )
    )
    n, avg, population = F.col("competitor_count"), F.col("_avg"), F.coalesce("_pop", F.lit(0))
    populations = population_lookup(city_profiles)
    return (
        cells.join(averages, ["strategic_category", "open_month"])
        .join(populations, F.col("city") == F.col("_pop_city"), "left")
        .select(
            "open_month",
            *CELL_KEY,
            "opened_count",
            "competitor_count",
            population.alias("estimated_population"),
            rnd(avg, 2).alias("regional_avg_count"),
            msi_score(n, avg).alias("msi_score"),
            opportunity_score(population, n).alias("opportunity_score"),
            density_per_10k(n, population).alias("density_per_10k"),
            gap_status(saturation_ratio(n, avg)).alias("market_gap_status"),
        )
    )


def business_survival(
    feed: DataFrame, city_profiles: DataFrame, classifier: Classifier, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Share of licences still open at each age, per category (Kaplan-Meier estimate).

    A licence is at risk from the age at which it was first seen to the age at its first
    closure, or at ``as_of`` if it never closed.
    """
    changed, closed = F.col("source_updated_at"), upper_strip("license_status") == "CLOSED"
    licences = dated_licences(
        feed,
        city_profiles,
        classifier,
        F.min_by(F.coalesce(closed, F.lit(False)), F.when(changed.isNotNull(), version_rank())).alias("_starts_closed"),
        utc_date(F.min(changed)).alias("_seen"),
        utc_date(F.min(F.when(closed, changed))).alias("_closed"),
    ).where("NOT _starts_closed AND _seen >= open_date")

    def age(day: Column) -> Column:
        return F.floor(days_between(day, "open_date") / F.lit(DAYS_PER_YEAR)).cast("int")

    spans = (
        licences.select(
            "strategic_category",
            age(F.col("_seen")).alias("_from"),
            age(F.coalesce("_closed", F.lit(as_of))).alias("_to"),
            F.col("_closed").isNotNull().alias("_ends"),
        )
        .where("_from <= _to")
        .groupBy("strategic_category", "_from", "_to", "_ends")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ages = spans.withColumn("age_years", F.explode(F.sequence("_from", "_to")))
    at_age = ages.groupBy("strategic_category", "age_years").agg(
        F.sum("_n").alias("at_risk"),
        F.sum(F.when(F.col("_ends") & (F.col("age_years") == F.col("_to")), F.col("_n")).otherwise(0)).alias("closed"),
    )
    so_far = Window.partitionBy("strategic_category").orderBy("age_years")
    return at_age.withColumn("survival", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far))


def market_turnover(history: DataFrame, current: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """Licences that started, stopped and were trading at each month's end, by city and category.

    ``history`` has every licence's status versions, ``current`` its newest state.  Only
    months in which a licence started or stopped have a row.
    """
    licences = in_scope_current(current, city_profiles).select(
        "license_number", "city", "strategic_category", F.col("open_date").cast("date").alias("_opened")
    )
    changed = utc_date("valid_from")
    # The first known status also holds for the time since the licence opened.
    since = F.when(F.col("version_no") == 1, F.least(changed, "_opened")).otherwise(changed)
    versions = history.join(licences, "license_number").select(
        "license_number",
        "version_no",
        "city",
        "strategic_category",
        F.trunc(since, "month").alias("month"),
        F.coalesce(F.col("status") == "ACTIVE", F.lit(False)).alias("_trades"),
    )
    # Later versions never take effect in an earlier month, so one order serves both steps.
    by_licence = Window.partitionBy("license_number").orderBy("version_no")
    following = F.lead("month").over(by_licence)
    month_ends = versions.select("*", following.alias("_following")).where("_following IS NULL OR _following <> month")
    traded = F.lag("_trades", 1, False).over(by_licence)
    changes = month_ends.select("*", traded.alias("_traded")).where("_trades <> _traded")
    counts = changes.groupBy("city", "strategic_category", "month").agg(
        F.count_if("_trades").alias("started_count"), F.count_if("_traded").alias("stopped_count")
    )
    so_far = Window.partitionBy("city", "strategic_category").orderBy("month")
    return counts.withColumn("trading_count", F.sum(F.col("started_count") - F.col("stopped_count")).over(so_far))


def unmet_demand(feed: DataFrame, city_profiles: DataFrame, zip_profiles: DataFrame, classifier: Classifier) -> DataFrame:
    """How many more businesses of each category a ZIP's residents would carry at the rate
    of all ZIPs together; largest shortfall first.

    ZIPs are those of the in-scope cities that have residents.
    """
    newest = F.max_by(F.struct("zip", "naics_code", "license_status"), version_rank())
    licences = feed.groupBy("license_number").agg(newest.alias("_newest")).select(
        clean_zip("_newest.zip").alias("zip_code"),
        strip("_newest.naics_code").alias("naics_code"),
        upper_strip("_newest.license_status").alias("status"),
    )
    counts = (
        classifier.classify(licences.where("status = 'ACTIVE'"), "naics_code")
        .groupBy("zip_code", "strategic_category")
        .agg(F.count(F.lit(1)).alias("competitor_count"))
    )
    categories = sorted({rule.category for rule in classifier.rules} | {classifier.default})
    zips = city_profiles.where("in_scope").select(F.explode("zip_codes").alias("zip_code")).distinct()
    markets = (
        zips.join(zip_profiles.where("population > 0"), "zip_code")
        .select("zip_code", F.col("population").alias("zip_population"), F.explode(F.array(*map(F.lit, categories))).alias("strategic_category"))
        .join(counts, ["zip_code", "strategic_category"], "left")
        .fillna(0, ["competitor_count"])
    )
    markets = materialize(markets, "zip-markets")
    rates = markets.groupBy("strategic_category").agg((F.sum("competitor_count") / F.sum("zip_population")).alias("_rate"))
    expected = F.col("_rate") * F.col("zip_population")
    return (
        markets.join(rates, "strategic_category")
        .select(
            "zip_code",
            "strategic_category",
            "competitor_count",
            "zip_population",
            expected.alias("expected_count"),
            rnd(expected - F.col("competitor_count"), 1).alias("shortfall"),
        )
        .orderBy(F.desc("shortfall"), "zip_code", "strategic_category")
    )
