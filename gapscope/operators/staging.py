"""Staging: landed licence records to cleaned, classified, located rows.

Every source is first reduced to the same raw roles (``raw_ubi``, ``raw_name``,
``raw_city``, ``raw_zip``, ``raw_code``, ``raw_desc``, ``raw_date``,
``raw_status`` and a stable ``raw_key``), then cleaned by one shared function,
so the primary feed and the JSON portals stage identically.

The whole step is narrow: one scan, column expressions, and a join with the
small city lookup that Spark broadcasts.  It needs no shuffle at any scale.
Only the city and ZIP, which decide whether a row is kept, are cleaned for every
landed row; the other columns are cleaned after the drop, for kept rows only.

A row is kept when its cleaned city is an in-scope city and its ZIP cleans to
five digits; otherwise it is dropped as ``unknown_city`` or ``bad_zip`` (the city
test comes first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.config import EXTRACT_ROW_CAP, JITTER_DEGREES, JITTER_SEED
from gapscope.functions.dates import parse_open_timestamp
from gapscope.functions.geo import jitter_offsets
from gapscope.functions.text import clean_zip, strip, upper_strip
from gapscope.operators.lookups import Classifier

STAGING_COLUMNS = [
    "ubi",
    "business_name",
    "city",
    "zip_code",
    "latitude",
    "longitude",
    "naics_code",
    "naics_description",
    "strategic_category",
    "open_date",
    "status",
]

UNKNOWN_CITY = "unknown_city"
BAD_ZIP = "bad_zip"

LICENCE_FEED_IDS = ("record_id", "batch_id", "fetched_at", "source_updated_at", "license_number")


def licence_feed_roles(feed: DataFrame) -> DataFrame:
    """Bind the primary feed's columns to the staging roles."""
    return feed.select(
        *LICENCE_FEED_IDS,
        F.col("ubi").alias("raw_ubi"),
        F.col("trade_name").alias("raw_name"),
        F.col("city").alias("raw_city"),
        F.col("zip").alias("raw_zip"),
        F.col("naics_code").alias("raw_code"),
        F.col("naics_description").alias("raw_desc"),
        F.col("license_start_date").alias("raw_date"),
        F.col("license_status").alias("raw_status"),
        F.col("record_id").cast("string").alias("raw_key"),
    )


def locate(roles: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the cleaned city and ZIP, the in-scope city's centroid and a
    ``drop_reason`` (null for rows that stage).

    Only the two values that decide whether a row is kept are computed here, for
    every landed row; everything else is cleaned after the drop, on kept rows.
    ``cities`` is :func:`gapscope.operators.lookups.city_lookup`.
    """
    keyed = roles.select("*", upper_strip("raw_city").alias("city"), clean_zip("raw_zip").alias("zip_code"))
    located = keyed.join(cities, F.col("city") == F.col("_lookup_city"), "left")
    return located.withColumn(
        "drop_reason",
        F.when(F.col("_lookup_city").isNull(), F.lit(UNKNOWN_CITY)).when(
            F.col("zip_code").isNull(), F.lit(BAD_ZIP)
        ),
    )


def assess(roles: DataFrame, cities: DataFrame) -> DataFrame:
    """Landed roles with the keep/drop decision (see :func:`locate`)."""
    return locate(roles, cities)


def kept_rows(
    assessed: DataFrame,
    classifier: Classifier,
    keep: tuple[str, ...] = ("record_id",),
    seed: int = JITTER_SEED,
    degrees: float = JITTER_DEGREES,
) -> DataFrame:
    """The staged rows: ``keep`` columns followed by the staging columns."""
    kept = assessed.where(F.col("drop_reason").isNull())
    lat_offset, lon_offset = jitter_offsets(F.col("raw_key"), seed, degrees)
    cleaned = kept.select(
        *keep,
        strip("raw_ubi").alias("ubi"),
        strip("raw_name").alias("business_name"),
        "city",
        "zip_code",
        (F.col("_centroid_lat") + lat_offset).alias("latitude"),
        (F.col("_centroid_lon") + lon_offset).alias("longitude"),
        strip("raw_code").alias("naics_code"),
        strip("raw_desc").alias("naics_description"),
        parse_open_timestamp("raw_date").alias("open_date"),
        upper_strip("raw_status").alias("status"),
    )
    classified = classifier.classify(cleaned, "naics_code")
    return classified.select(*keep, *STAGING_COLUMNS)


def stage_licence_feed(feed: DataFrame, cities: DataFrame, classifier: Classifier) -> DataFrame:
    """Staged rows of the primary feed (repeats and versions kept)."""
    return kept_rows(assess(licence_feed_roles(feed), cities), classifier)


def rejected_records(feed: DataFrame, cities: DataFrame) -> DataFrame:
    """Landed rows that staging drops, with raw values and the reason."""
    assessed = assess(licence_feed_roles(feed), cities)
    return assessed.where(F.col("drop_reason").isNotNull()).select(
        "record_id",
        "license_number",
        F.col("raw_city").alias("city"),
        F.col("raw_zip").alias("zip"),
        F.col("drop_reason").alias("reason"),
    )


def staging_audit(assessed: DataFrame) -> DataFrame:
    """One row: received, dropped (by reason) and kept."""
    reason = F.col("drop_reason")
    return assessed.agg(
        F.count(F.lit(1)).alias("received"),
        F.count(reason).alias("dropped"),
        F.count_if(reason == F.lit(UNKNOWN_CITY)).alias("dropped_unknown_city"),
        F.count_if(reason == F.lit(BAD_ZIP)).alias("dropped_bad_zip"),
        F.count_if(reason.isNull()).alias("kept"),
    )


def category_breakdown(staged: DataFrame) -> DataFrame:
    """Staged rows per strategic category, largest first (ties by name)."""
    return (
        staged.groupBy("strategic_category")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.desc("record_count"), F.asc("strategic_category"))
    )


# Ranges that ids are counted in at a time while looking for a cut.
CUT_RANGES = 1_000


def cut_after(rows: DataFrame, column: str, count: int) -> int | None:
    """A value of a whole-number ``column`` with at least ``count`` rows up to it, and hardly
    more; None if there are not as many rows.

    Rows are counted per range of values, and the range that holds the wanted row is
    divided again, until it adds no more than a hundredth of ``count`` or is one value.
    """
    bounds = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    low, high, total = bounds
    if total <= count:
        return None
    below = 0
    while True:
        width = (high - low) // CUT_RANGES + 1
        within = rows.where(F.col(column).between(low, high))
        ranges = within.groupBy(F.expr(f"({column} - {low}L) DIV {width}L").alias("_range")).count().collect()
        for place, size in sorted((row["_range"], row["count"]) for row in ranges):
            if below + size >= count:
                break
            below += size
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
        if width == 1 or below + size <= count * 1.01:
            return high


def capped_city_extract(feed: DataFrame, city_profiles: DataFrame, cap: int = EXTRACT_ROW_CAP) -> DataFrame:
    """Source-side extract: rows whose raw city is an allowed city exactly as
    typed, the ``cap`` smallest record ids (all of them when fewer).

    A plain ``orderBy().limit(cap)`` sends up to ``cap`` rows from every task to a
    single task.  Here only the rows up to a cut found by counting are sorted, which are
    hardly more than ``cap`` in all.
    """
    allowed = city_profiles.where(F.col("in_scope")).select("city")
    matched = feed.join(allowed, "city", "left_semi").select(*feed.columns)
    cut = cut_after(matched, "record_id", cap)
    if cut is None:
        return matched
    return matched.where(F.col("record_id") <= cut).orderBy("record_id").limit(cap)
