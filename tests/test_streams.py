"""Streaming and resumable staging: final sinks equal the batch answers, and a
stop followed by a restart neither loses nor repeats rows."""

from __future__ import annotations

import pytest

from gapscope.jobs import streams
from gapscope.jobs.common import Inputs
from gapscope.operators import history
from gapscope.operators.staging import kept_rows
from gapscope.plans import resume
from gapscope.sources.landed import LICENCE_FEED_SCHEMA
from gapscope.sources.store import TableStore
from gapscope.streaming import licence_stream as ls
from tests.helpers import assert_same_rows, normalized

CASES = [
    ("streaming_staging", streams.streaming_staging, streams.STREAMING_STAGING_SQL),
    ("streaming_dedupe", streams.streaming_dedupe, streams.STREAMING_DEDUPE_SQL),
    ("streaming_cell_counts", streams.streaming_cell_counts, streams.STREAMING_CELL_COUNTS_SQL),
    ("streaming_daily_updates", streams.streaming_daily_updates, streams.STREAMING_DAILY_UPDATES_SQL),
    ("resume_staging_after_stop", streams.resume_staging_after_stop, streams.RESUME_STAGING_AFTER_STOP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, medium_dir, out_root, name, job, sql):
    assert_same_rows(job(spark, medium_dir, out_root), sql, medium_dir)


def test_streaming_current_licences_equals_batch_upsert(spark, small_dir, out_root):
    from gapscope.jobs.history import LICENCE_CURRENT_SQL

    assert_same_rows(streams.streaming_current_licences(spark, small_dir, out_root), LICENCE_CURRENT_SQL, small_dir)


def _landing(spark, small_dir, folder, parts):
    """Write the feed into ``folder`` as ``len(parts)`` separate deliveries."""
    feed = spark.read.parquet(f"{small_dir}/licence_feed.parquet")
    for lo, hi in parts:
        chunk = feed.where((feed.record_id % 4 >= lo) & (feed.record_id % 4 < hi))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_restart_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/restart")
    landing = f"{scratch}/restart/landing"
    inputs = Inputs.load(spark, small_dir)

    def run():
        source = spark.readStream.schema(LICENCE_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        ls.stream_staging(source, inputs.cities, inputs.classifier, store.path("staged"), store.path("ck/staged")).awaitTermination()
        ls.stream_dedupe(source, store.path("dedupe"), store.path("ck/dedupe")).awaitTermination()
        ls.stream_current_licences(source, inputs.classifier, store, "current", store.path("ck/current")).awaitTermination()
        ls.stream_cell_counts(source, inputs.cities, inputs.classifier, store, "cells", store.path("ck/cells")).awaitTermination()
        ls.stream_daily_updates(source, store, "daily", store.path("ck/daily")).awaitTermination()

    _landing(spark, small_dir, landing, [(0, 1), (1, 2)])
    run()  # first run, then a stop
    _landing(spark, small_dir, landing, [(2, 3), (3, 4), (0, 1)])  # more deliveries, one of them a re-delivery
    run()  # restart from the checkpoints

    staged_expected = inputs.staged_feed()
    staged_got = store.read("staged")
    # Every landed row is staged once per delivery: the re-delivered quarter twice.
    redelivered = staged_expected.where(staged_expected.record_id % 4 == 0)
    assert normalized(staged_got.collect()) == normalized(staged_expected.unionByName(redelivered).collect())
    dedupe = store.read("dedupe")
    assert dedupe.count() == dedupe.select("record_id").distinct().count()
    assert dedupe.count() == spark.read.parquet(f"{small_dir}/licence_feed.parquet").select("record_id").distinct().count()
    batch_current = normalized(
        history.current_view(history.merge_current(history.licence_versions(inputs.landed.licence_feed, inputs.classifier))).collect()
    )
    assert normalized(history.current_view(store.latest("current")).collect()) == batch_current
    cells = {(r.city, r.zip_code, r.strategic_category): r.record_count for r in store.latest("cells").collect()}
    expected_cells = {
        (r.city, r.zip_code, r.strategic_category): r["count"]
        for r in staged_expected.dropDuplicates(["record_id"]).groupBy("city", "zip_code", "strategic_category").count().collect()
    }
    assert cells == expected_cells
    # Rows of one change day arrive spread over several deliveries and the restart.
    assert_same_rows(ls.daily_updates(store.latest("daily")), streams.STREAMING_DAILY_UPDATES_SQL, small_dir)


def test_resume_after_stop_commits_each_batch_once(spark, medium_dir, scratch):
    inputs = Inputs.load(spark, medium_dir)
    store = TableStore(spark, f"{scratch}/resume")
    args = (spark, inputs.landed.licence_feed, inputs.landed.feed_batches, inputs.cities, inputs.classifier, store, "t")
    assert resume.stage_batches(*args, max_commits=1) == 1  # stop after the first batch
    # A stopped run leaves staged rows of the next batch behind that the log does not name.
    landed = resume.landed_batches(inputs.landed.licence_feed, inputs.landed.feed_batches)
    pending = resume.pending_batches(landed, resume.committed_batches(store, "t")).orderBy("landed_at", "batch_id").first()
    partial = inputs.staged_feed(inputs.landed.licence_feed.where(f"batch_id = {pending.batch_id}")).limit(5)
    store.add("t", partial.selectExpr(f"{pending.batch_id}L AS batch_id", "*"))
    resume.stage_batches(*args)  # restart
    assert resume.stage_batches(*args) == 0  # nothing left
    assert_same_rows(resume.committed_rows(store, "t"), streams.RESUME_STAGING_AFTER_STOP_SQL, medium_dir)


def test_rows_landing_after_their_batch_was_committed(spark, medium_dir, scratch):
    inputs = Inputs.load(spark, medium_dir)
    store = TableStore(spark, f"{scratch}/resume-late")
    feed = inputs.landed.licence_feed
    rest = (inputs.landed.feed_batches, inputs.cities, inputs.classifier, store, "t", 100)
    assert resume.stage_batches(spark, feed.where("record_id % 10 > 0"), *rest) > 0
    assert resume.stage_batches(spark, feed, *rest) > 0
    assert_same_rows(resume.committed_rows(store, "t"), streams.RESUME_STAGING_AFTER_STOP_SQL, medium_dir)


def test_long_backlog_is_staged_in_few_commits(spark, small_dir, scratch):
    inputs = Inputs.load(spark, small_dir)
    store = TableStore(spark, f"{scratch}/resume-backlog")
    one = inputs.landed.licence_feed.where("record_id = 1").limit(1).drop("batch_id")
    feed = one.crossJoin(spark.range(20).toDF("batch_id")).select(*LICENCE_FEED_SCHEMA.names)
    manifest = spark.range(20).selectExpr("id AS batch_id", "'primary_feed' AS source", "timestamp_seconds(id) AS landed_at")
    args = (spark, feed, manifest, inputs.cities, inputs.classifier, store, "t")
    assert resume.stage_batches(*args, max_commits=1) == 1  # a stop
    assert 1 < resume.stage_batches(*args) <= resume.COMMITS_PER_BACKLOG
    assert resume.committed_batches(store, "t").count() == 20
    assert normalized(resume.committed_rows(store, "t").collect()) == normalized(
        kept_rows(inputs.assessed_feed(feed), inputs.classifier, keep=("batch_id", "record_id")).collect()
    )


def test_current_licences_keep_no_second_copy_as_state(spark, small_dir, out_root):
    streams.streaming_current_licences(spark, small_dir, out_root)
    store = TableStore(spark, out_root, small_dir)
    assert store.exists("_checkpoints/stream_current") and not store.exists("_checkpoints/stream_current/state")
