"""Checks and views of the landed data before and around staging.

Value views (ZIPs, codes, dates, cities) group by the raw value first and apply
the cleaning expression to each distinct value afterwards, so the expression runs
once per distinct value instead of once per row.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapscope.functions.dates import parse_open_date
from gapscope.functions.text import clean_zip, strip, upper_strip
from gapscope.operators.history import version_rank
from gapscope.operators.lookups import Classifier
from gapscope.sources.json_pages import OBJECTS, parse_pages


def _value_counts(feed: DataFrame, column: str) -> DataFrame:
    return feed.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def clean_zip_codes(feed: DataFrame) -> DataFrame:
    counts = _value_counts(feed, "zip")
    return counts.select("zip", clean_zip("zip").alias("zip_code"), "row_count")


def classify_industries(feed: DataFrame, classifier: Classifier) -> DataFrame:
    counts = _value_counts(feed, "naics_code").withColumn("clean_code", strip("naics_code"))
    classified = classifier.classify(counts, "clean_code", "strategic_category", "matched_priority")
    return classified.select("naics_code", "clean_code", "matched_priority", "strategic_category", "row_count")


def parse_open_dates(feed: DataFrame) -> DataFrame:
    counts = _value_counts(feed, "license_start_date")
    return counts.select("license_start_date", parse_open_date("license_start_date").alias("open_date"), "row_count")


def city_resolution(feed: DataFrame, city_profiles: DataFrame) -> DataFrame:
    counts = _value_counts(feed, "city").withColumn("clean_city", upper_strip("city"))
    profiles = city_profiles.select(F.col("city").alias("_known_city"), F.col("in_scope").alias("_in_scope"))
    joined = counts.join(profiles, F.col("clean_city") == F.col("_known_city"), "left")
    return joined.select(
        "city",
        "clean_city",
        F.col("_known_city").isNotNull().alias("known"),
        F.coalesce(F.col("_in_scope"), F.lit(False)).alias("in_scope"),
        "row_count",
    )


def dedupe_exact_repeats(feed: DataFrame) -> DataFrame:
    """One row per record_id.  Copies are identical, so any one will do; the
    de-duplication aggregates map-side first, so a record delivered many times
    does not pile up in one task."""
    return feed.dropDuplicates(["record_id"])


def late_records(feed: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Records that landed more than ``threshold_days`` after their last source change."""
    micros = F.unix_micros("fetched_at") - F.unix_micros("source_updated_at")
    late = dedupe_exact_repeats(feed).where(
        F.col("source_updated_at").isNotNull() & (micros > F.lit(threshold_days * 86_400_000_000))
    )
    return late.select(
        "record_id",
        "license_number",
        "batch_id",
        "fetched_at",
        "source_updated_at",
        (micros / F.lit(3_600_000_000.0)).alias("lateness_hours"),
    )


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Null, blank and distinct counts of every column.

    Each column is read and reduced to its distinct values on its own, so a task holds the
    values of one column at a time.  The figures then come from those (smaller) tables.
    """
    fields = feed.schema.fields

    def values(field: T.StructField) -> DataFrame:
        value = F.col(field.name)
        return _value_counts(feed, field.name).select(
            F.lit(field.name).alias("column_name"),
            value.isNull().alias("_null"),
            (strip(value) == "" if isinstance(field.dataType, T.StringType) else F.lit(False)).alias("_blank"),
            "row_count",
        )

    per_column = functools.reduce(DataFrame.unionByName, map(values, fields)).groupBy("column_name").agg(
        F.sum(F.when(F.col("_null"), F.col("row_count")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("_blank"), F.col("row_count")).otherwise(0)).alias("blank_count"),
        F.count_if(~F.col("_null")).alias("distinct_count"),
    )
    order = functools.reduce(
        lambda expr, i_f: expr.when(F.col("column_name") == i_f[1].name, F.lit(i_f[0])),
        enumerate(fields),
        F.when(F.lit(False), F.lit(-1)),
    )
    return per_column.orderBy(order).select("column_name", "null_count", "blank_count", "distinct_count")


def batch_manifest_check(batches: DataFrame, feed: DataFrame, pages: DataFrame, primary_source: str) -> DataFrame:
    """Reconcile every requested batch with what arrived.

    Primary batches count landed feed rows; portal batches count JSON objects in
    their pages, where a page whose body repeats an earlier page of the same batch
    counts as repeated.  Both sides are reduced per batch before the join.
    """
    feed_counts = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("record_id").alias("_distinct")
    ).select("batch_id", "_rows", (F.col("_rows") - F.col("_distinct")).alias("_repeats"))
    per_body = pages.groupBy("batch_id", "body").agg(F.count(F.lit(1)).alias("_copies"))
    page_counts = (
        parse_pages(per_body)
        .select("batch_id", F.coalesce(F.size(OBJECTS), F.lit(0)).alias("_objects"), "_copies")
        .groupBy("batch_id")
        .agg(
            F.sum(F.col("_objects") * F.col("_copies")).cast("long").alias("_p_rows"),
            F.sum(F.col("_objects") * (F.col("_copies") - 1)).cast("long").alias("_p_repeats"),
        )
    )
    joined = batches.join(feed_counts, "batch_id", "left").join(page_counts, "batch_id", "left")
    primary = F.col("source") == F.lit(primary_source)
    received = F.when(primary, F.coalesce("_rows", F.lit(0))).otherwise(F.coalesce("_p_rows", F.lit(0)))
    repeated = F.when(primary, F.coalesce("_repeats", F.lit(0))).otherwise(F.coalesce("_p_repeats", F.lit(0)))
    out = joined.select(
        "batch_id",
        "source",
        "declared_records",
        received.cast("long").alias("received_records"),
        repeated.cast("long").alias("repeated_records"),
        "landed_at",
        "http_status",
    )
    distinct = F.col("received_records") - F.col("repeated_records")
    declared = F.col("declared_records")
    verdict = (
        F.when(F.col("landed_at").isNull() | (F.col("http_status") != 200), F.lit("failed"))
        .when(declared.isNull(), F.lit("unreported"))
        .when(distinct < declared, F.lit("short"))
        .when(distinct > declared, F.lit("excess"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "batch_id", "source", "declared_records", "received_records", "repeated_records", verdict.alias("verdict")
    )


def multi_licence_businesses(feed: DataFrame) -> DataFrame:
    """Businesses (stripped ubi) holding two or more distinct licences."""
    rows = feed.select(strip("ubi").alias("ubi"), "license_number", upper_strip("city").alias("city")).where(
        F.col("ubi").isNotNull()
    )
    per_business = rows.groupBy("ubi").agg(
        F.count_distinct("license_number").alias("licence_count"),
        F.count_distinct("city").alias("city_count"),
    )
    return per_business.where(F.col("licence_count") >= 2).orderBy(F.desc("licence_count"), F.asc("ubi"))


def rule_coverage(feed: DataFrame, rules: DataFrame, classifier: Classifier) -> DataFrame:
    """How many landed rows each classification rule decides (0 for rules that
    never fire), plus one row with a null priority for rows that fall through to
    the default category.  Rows are classified per distinct code first."""
    per_code = _value_counts(feed, "naics_code").withColumn("clean_code", strip("naics_code"))
    decided = classifier.classify(per_code, "clean_code", "_category", "_priority")
    per_rule = decided.groupBy("_priority").agg(
        F.sum("row_count").cast("long").alias("matched_rows"),
        F.count(F.lit(1)).alias("distinct_codes"),
    )
    listed = rules.join(per_rule, F.col("priority").eqNullSafe(F.col("_priority")), "full_outer")
    return listed.select(
        F.coalesce(F.col("priority"), F.col("_priority")).alias("priority"),
        "match_type",
        "code_value",
        F.coalesce(F.col("category"), F.lit(classifier.default)).alias("category"),
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.col("distinct_codes"), F.lit(0)).cast("long").alias("distinct_codes"),
    )


def repaired_records(feed: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """Records that staging drops, with city and ZIP filled in where they can be known.

    A missing value comes from the newest version of the licence that has one; a city
    still missing comes from the ZIP, if only one city has it.
    """
    cities = city_profiles.select(F.col("city").alias("_known"), F.col("in_scope").alias("_in_scope"))
    rows = feed.select(
        *("record_id", "license_number", "source_updated_at", "fetched_at"),
        upper_strip("city").alias("_city"),
        clean_zip("zip").alias("_own_zip"),
    ).join(cities, F.col("_city") == F.col("_known"), "left")

    def newest(value: str) -> Column:
        return F.max_by(value, F.when(F.col(value).isNotNull(), version_rank()))

    of_licence = rows.groupBy("license_number").agg(
        newest("_known").alias("_licence_city"), newest("_own_zip").alias("_licence_zip")
    )
    only_city = (
        city_profiles.select("city", F.explode("zip_codes").alias("zip_code"))
        .groupBy("zip_code")
        .agg(F.min("city").alias("_zip_city"), F.count_distinct("city").alias("_cities"))
        .where("_cities = 1")
    )
    dropped = rows.where("_own_zip IS NULL OR NOT coalesce(_in_scope, false)").dropDuplicates(["record_id"])
    filled = (
        dropped.drop("_in_scope")
        .join(of_licence, "license_number")
        .withColumn("zip_code", F.coalesce("_own_zip", "_licence_zip"))
        .join(only_city, "zip_code", "left")
        .withColumn("city", F.coalesce("_known", "_licence_city", "_zip_city"))
        .join(cities.withColumnRenamed("_known", "_final"), F.col("city") == F.col("_final"), "left")
    )
    return filled.select(
        "record_id",
        "license_number",
        "city",
        F.expr("CASE WHEN _known IS NOT NULL THEN 'own' WHEN _licence_city IS NOT NULL THEN 'licence' "
               "WHEN _zip_city IS NOT NULL THEN 'lookup' END").alias("city_source"),
        "zip_code",
        F.expr("CASE WHEN _own_zip IS NOT NULL THEN 'own' WHEN _licence_zip IS NOT NULL THEN 'licence' END").alias(
            "zip_source"
        ),
        F.expr("CASE WHEN NOT _in_scope THEN 'out_of_scope' WHEN _in_scope AND zip_code IS NOT NULL THEN 'repaired' "
               "ELSE 'unrepaired' END").alias("outcome"),
    )
