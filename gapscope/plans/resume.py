"""Resumable staging: stage the primary feed batch by batch with durable commits.

Batches are the landed primary-feed entries of the manifest, in landing order.  The
staged rows of the next batches are written as a new version of the table.  They count
from the moment the commit log names that version for these batches, so a stopped run
leaves nothing visible, and a restart goes on with the first batch not committed.

Each commit reads the feed, so a long backlog is taken in few commits, whatever its length.

The log also holds how many rows of a batch had landed.  When more of them land later,
the count differs and the batch is staged again; its new version then replaces the old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.operators.staging import assess, kept_rows, licence_feed_roles
from gapscope.sources.landed import PRIMARY_FEED
from gapscope.sources.store import TableStore, materialize, scratch_scope

COMMIT_LOG_SUFFIX = "_commits"
# A longer backlog takes more batches at a time, so that it needs at most this many commits.
COMMITS_PER_BACKLOG = 6


def landed_manifest(manifest: DataFrame, source: str = PRIMARY_FEED) -> DataFrame:
    """Manifest rows of the batches of ``source`` that landed."""
    return manifest.where((F.col("source") == source) & F.col("landed_at").isNotNull())


def landed_batches(feed: DataFrame, manifest: DataFrame, source: str = PRIMARY_FEED) -> DataFrame:
    """Batches of ``source`` that landed, with the number of their rows landed so far."""
    batches = landed_manifest(manifest, source)
    sizes = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    return batches.join(sizes, "batch_id", "left").select(
        "batch_id", "landed_at", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows")
    )


def pending_batches(landed: DataFrame, done: DataFrame | None) -> DataFrame:
    """Landed batches that are not done, or have got more rows since."""
    if done is None:
        return landed
    return landed.join(done, ["batch_id", "landed_rows"], "left_anti").select(landed.columns)


def committed_batches(store: TableStore, table: str) -> DataFrame | None:
    """Committed batches with their landed rows and the version that holds their staged rows."""
    log = table + COMMIT_LOG_SUFFIX
    return store.latest(log) if store.commits(log) else None


def stage_batches(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    cities: DataFrame,
    classifier,
    store: TableStore,
    table: str,
    batches_per_commit: int = 1,
    max_commits: int | None = None,
) -> int:
    """Stage pending batches; returns how many commits were made.

    A commit takes ``batches_per_commit`` batches, or more when the backlog would need
    over :data:`COMMITS_PER_BACKLOG` commits otherwise.
    ``max_commits`` stops early after that many commits (a stop at a batch
    boundary); a later call resumes where this one stopped.
    """
    commits = 0
    with scratch_scope(spark):
        landed = materialize(landed_batches(feed, manifest), "landed-batches")
        backlog = pending_batches(landed, committed_batches(store, table)).count()
        at_once = max(batches_per_commit, -(-backlog // COMMITS_PER_BACKLOG))
        while max_commits is None or commits < max_commits:
            pending = pending_batches(landed, committed_batches(store, table))
            chunk = materialize(pending.orderBy("landed_at", "batch_id").limit(at_once), "next-batches")
            if chunk.isEmpty():
                break
            rows = feed.join(chunk, "batch_id", "left_semi")
            version = store.add(
                table, kept_rows(assess(licence_feed_roles(rows), cities), classifier, keep=("batch_id", "record_id"))
            )
            done = chunk.select("batch_id", "landed_rows", F.lit(version).alias("staged_version"))
            store.upsert(table + COMMIT_LOG_SUFFIX, done, ["batch_id"])
            commits += 1
    return commits


def committed_rows(store: TableStore, table: str) -> DataFrame | None:
    """Staged rows of committed batches, or None before the first commit."""
    done = committed_batches(store, table)
    if done is None:
        return None
    rows = store.read_with_versions(table)
    current = done.select("batch_id", F.col("staged_version").alias("version"))
    return rows.join(current, ["batch_id", "version"], "left_semi").select(rows.columns).drop("version")
