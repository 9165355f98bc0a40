"""Licence versions over time: the current state of every licence, the validity
intervals of its statuses, and trends derived from them.

A licence (``license_number``) reappears in later deliveries whenever it changes.
Versions can land out of order, so "latest" is decided by the portal's change
time (``source_updated_at``, null lowest), then landing time, then record id, and
never by arrival order.  Merging is therefore order-independent and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.dates import parse_open_timestamp, utc_date
from gapscope.functions.text import strip, upper_strip
from gapscope.operators.lookups import Classifier
from gapscope.sources.store import TableStore

CURRENT_COLUMNS = [
    "license_number",
    "record_id",
    "fetched_at",
    "source_updated_at",
    "ubi",
    "business_name",
    "city",
    "naics_code",
    "strategic_category",
    "open_date",
    "status",
]

# Hidden column of the stored current table: the record ids merged so far.
VERSION_IDS = "version_ids"


def licence_versions(feed: DataFrame, classifier: Classifier) -> DataFrame:
    """Landed rows cleaned into candidate current-licence rows."""
    cleaned = feed.select(
        "license_number",
        "record_id",
        "fetched_at",
        "source_updated_at",
        strip("ubi").alias("ubi"),
        strip("trade_name").alias("business_name"),
        upper_strip("city").alias("city"),
        strip("naics_code").alias("naics_code"),
        parse_open_timestamp("license_start_date").alias("open_date"),
        upper_strip("license_status").alias("status"),
    )
    cleaned = classifier.classify(cleaned, "naics_code")
    return cleaned.select(*CURRENT_COLUMNS, F.array("record_id").alias(VERSION_IDS))


def version_rank() -> Column:
    """Order of a licence's versions; the greatest is the newest."""
    return F.struct("source_updated_at", "fetched_at", "record_id")


def merge_current(*candidates: DataFrame, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """Fold candidate rows (landed versions and/or an earlier current table, each
    with ``version_ids``) into one row per licence.

    The winner is the row with the greatest (source_updated_at, fetched_at,
    record_id), nulls lowest.  Aggregation is partial per task, so a licence
    delivered many times is reduced before the shuffle; the id sets are
    collected as sets, so re-delivered copies never pile up in one buffer.

    Jobs that need few ``columns`` name them: Spark does not see which fields of the
    winner are used later, and would shuffle them all.
    """
    rows = candidates[0]
    for more in candidates[1:]:
        rows = rows.unionByName(more)
    payload = [c for c in columns if c != "license_number"]
    merged = rows.groupBy("license_number").agg(
        F.max_by(F.struct(*payload), version_rank()).alias("_best"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(VERSION_IDS)))).alias(VERSION_IDS),
    )
    return merged.select("license_number", *[F.col(f"_best.{c}").alias(c) for c in payload], VERSION_IDS)


def current_view(current: DataFrame) -> DataFrame:
    """The current-licence table as published: version_count instead of the ids."""
    columns = [c for c in CURRENT_COLUMNS if c in current.columns]
    return current.select(*columns, F.size(VERSION_IDS).cast("long").alias("version_count"))


HISTORY_COLUMNS = ["license_number", "version_no", "record_id", "status", "valid_from", "valid_to", "is_current"]


def history_versions(feed: DataFrame) -> DataFrame:
    """Distinct versions with a known change time, ready to be ordered."""
    return (
        feed.where(F.col("source_updated_at").isNotNull())
        .dropDuplicates(["record_id"])
        .select(
            "license_number",
            "record_id",
            "fetched_at",
            "source_updated_at",
            upper_strip("license_status").alias("status"),
        )
    )


def version_intervals(versions: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Number each licence's versions and give every status its validity interval.

    Versions are ordered by change time, landing time and record id, whatever
    order they landed in.  Windows are partitioned by licence, whose version
    count is small.
    """
    order = Window.partitionBy("license_number").orderBy("source_updated_at", "fetched_at", "record_id")
    extra = ["fetched_at"] if keep_fetched_at else []
    return versions.select(
        "license_number",
        F.row_number().over(order).cast("int").alias("version_no"),
        "record_id",
        "status",
        F.col("source_updated_at").alias("valid_from"),
        F.lead("source_updated_at").over(order).alias("valid_to"),
        F.lead("record_id").over(order).isNull().alias("is_current"),
        *extra,
    )


def status_history(feed: DataFrame) -> DataFrame:
    """Validity intervals of every licence's status, from all landed versions."""
    return version_intervals(history_versions(feed))


def merge_status_history(store: TableStore, table: str, feed: DataFrame) -> DataFrame:
    """Add newly landed versions to the stored ones and return all validity intervals.

    Only versions that are not stored yet are written, so a run without news writes
    nothing.  Intervals follow from the versions and are computed when read.
    """
    new = history_versions(feed)
    if store.commits(table):
        new = new.join(store.read(table).select("record_id"), "record_id", "left_anti").select(new.columns)
        if new.isEmpty():
            return version_intervals(store.read(table).dropDuplicates(["record_id"]))
    store.add(table, new)
    return version_intervals(store.read(table).dropDuplicates(["record_id"]))


def history_view(stored: DataFrame) -> DataFrame:
    return stored.select(*HISTORY_COLUMNS)


def monthly_closures(history: DataFrame) -> DataFrame:
    """Versions that move a licence to CLOSED, counted per UTC month."""
    order = Window.partitionBy("license_number").orderBy("version_no")
    previous = F.lag("status").over(order)
    closures = history.select("status", "valid_from", previous.alias("_previous")).where(
        (F.col("status") == F.lit("CLOSED"))
        & (F.col("_previous").isNull() | (F.col("_previous") != F.lit("CLOSED")))
    )
    return (
        closures.groupBy(F.trunc(utc_date("valid_from"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("closures"))
        .orderBy("month")
    )


def in_scope_current(current: DataFrame, city_profiles: DataFrame) -> DataFrame:
    cities = city_profiles.where(F.col("in_scope")).select(F.col("city").alias("_scope_city"))
    return current.join(cities, F.col("city") == F.col("_scope_city"), "left_semi")


def monthly_openings_by_category(current: DataFrame, city_profiles: DataFrame) -> DataFrame:
    rows = in_scope_current(current, city_profiles).where(F.col("open_date").isNotNull())
    return rows.groupBy(
        "city", "strategic_category", F.trunc(F.col("open_date").cast("date"), "month").alias("open_month")
    ).agg(F.count(F.lit(1)).alias("opened_count"))


def status_mix_by_city(current: DataFrame, city_profiles: DataFrame) -> DataFrame:
    per_status = (
        in_scope_current(current, city_profiles)
        .groupBy("city", "status")
        .agg(F.count(F.lit(1)).alias("licence_count"))
    )
    city_total = F.sum("licence_count").over(Window.partitionBy("city"))
    return per_status.select("city", "status", "licence_count", (F.col("licence_count") / city_total).alias("share"))
