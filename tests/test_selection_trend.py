"""KPIs after each batch against KPIs computed anew from all batches up to it."""

from __future__ import annotations

from pyspark.sql import functions as F

from gapscope.functions.dates import utc_date
from gapscope.jobs.common import Inputs
from gapscope.jobs.dashboard import selection_trend_kpis
from gapscope.operators import explore
from gapscope.operators.selection_trend import selection_trend
from tests.helpers import normalized

KPIS = ["city", "zip_code", "strategic_category", "total_competitors", "avg_density", "avg_opportunity", "avg_tenure_years", "opportunity_rating"]


def check_against_recomputed(trend, staged, batches, city_profiles, as_of):
    rows = trend.cache().collect()
    previous = {}
    for i, batch in enumerate(batches):
        up_to = staged.where(F.col("batch_id").isin([b.batch_id for b in batches[: i + 1]]))
        wanted = explore.all_selection_kpis(explore.scored_activity(explore.cell_activity(up_to, city_profiles, as_of[i]))).collect()
        got = [row for row in rows if row.batch_id == batch.batch_id]
        assert normalized([tuple(r[c] for c in KPIS) for r in got], 12) == normalized([tuple(r[c] for c in KPIS) for r in wanted], 12)
        totals = {tuple(r)[2:5]: r.total_competitors for r in got}
        assert all(r.competitor_change == r.total_competitors - previous.get(tuple(r)[2:5], 0) for r in got)
        previous = totals
    assert {row.batch_id for row in rows} <= {b.batch_id for b in batches}


def test_every_batch_of_the_feed(spark, small_dir):
    inputs = Inputs.load(spark, small_dir)
    staged = inputs.staged_feed(inputs.landed.licence_feed).join(inputs.landed.licence_feed.select("record_id", "batch_id").distinct(), "record_id")
    landed = inputs.landed.feed_batches.where("source = 'primary_feed' AND landed_at IS NOT NULL")
    batches = landed.select("batch_id", utc_date("landed_at").alias("day")).orderBy("landed_at", "batch_id").collect()
    assert len(batches) > 1
    check_against_recomputed(selection_trend_kpis(spark, small_dir), staged.cache(), batches, inputs.city_profiles, [b.day for b in batches])


def test_new_descriptions_change_earlier_records(spark):
    """Made-up records: a later batch describes a code anew, in another city, or for records without a code."""
    cities = spark.createDataFrame([("A", 1000), ("B", None)], "city STRING, population INT")
    rows = [
        (1, "A", "1", "x", "c1", "one", "2020-01-01"),
        (1, "A", "1", "x", None, None, None),
        (1, "A", "2", "y", None, "odd", "2021-05-05"),
        (2, "B", "1", "x", "c1", "two", None),
        (4, "A", "1", "x", None, "odd", "2030-01-01"),
        (4, "A", "1", "x", "c1", "two", "2020-01-01"),
        (9, "A", "1", "x", "c1", "never landed", "2020-01-01"),
    ]
    schema = "batch_id BIGINT, city STRING, zip_code STRING, strategic_category STRING, naics_code STRING, naics_description STRING, day STRING"
    staged = spark.createDataFrame(rows, schema).select(
        "*", F.col("day").cast("timestamp_ntz").alias("open_date"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude")
    )
    # Batch 3 brought nothing; batch 4 landed before batch 2.
    landed = [(1, "2024-01-01 10:00:00"), (4, "2024-01-02 23:30:00"), (3, "2024-01-05 00:00:00"), (2, "2024-02-01 00:00:00")]
    batches = spark.createDataFrame(landed, "batch_id BIGINT, at STRING").select("batch_id", F.to_timestamp("at").alias("landed_at"))
    order = batches.select("batch_id", utc_date("landed_at").alias("day")).orderBy("landed_at").collect()
    check_against_recomputed(selection_trend(staged, batches, cities), staged, order, cities, [b.day for b in order])
