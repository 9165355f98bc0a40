"""Approximate figures from mergeable sketches, computed in one pass.

Each aggregate keeps a fixed-size sketch per group and merges partial sketches
across tasks, so memory stays bounded however many rows a group holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.config import DEFAULT_AS_OF
from gapscope.functions.dates import days_between
from gapscope.functions.text import strip

# Relative standard error of the distinct-business estimate (HyperLogLog++).
DISTINCT_RSD = 0.02
# Rank accuracy of the tenure quantiles: error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; the count error is a small
# multiple of rows / tracked items.
TOP_K_TRACKED = 10_000


def approx_distinct_businesses_per_cell(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return staged.groupBy("city", "zip_code", "strategic_category").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.approx_count_distinct("ubi", rsd).alias("approx_business_count"),
    )


def approx_tenure_quantiles(
    staged: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    dated = staged.where(F.col("open_date").isNotNull()).select(
        "city", days_between(as_of, F.col("open_date").cast("date")).alias("age_days")
    )
    per_city = dated.groupBy("city").agg(
        F.count(F.lit(1)).alias("dated_count"),
        F.percentile_approx("age_days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_city.select(
        "city",
        "dated_count",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_top_codes(feed: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most frequent stripped, non-empty industry codes with estimated
    counts, from a frequent-items sketch built in one pass."""
    codes = feed.select(strip("naics_code").alias("code")).where(F.col("code").isNotNull() & (F.col("code") != ""))
    top = codes.agg(F.call_function("approx_top_k", F.col("code"), F.lit(k), F.lit(tracked)).alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item"))
    return items.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("code"),
        F.col("item.count").cast("long").alias("approx_count"),
    )
