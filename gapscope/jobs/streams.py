"""Streaming and resumable jobs over the landing feed.

Each job reads the landed licence feed as a stream, runs until everything that
has landed is processed (``availableNow``), and returns the sink as a table.
Sinks and checkpoints live in the output store of the landed folder, so running
a job again resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.jobs.common import Inputs
from gapscope.jobs.staging import STAGED_ROWS_SQL, staged_sql
from gapscope.operators.staging import STAGING_COLUMNS, kept_rows
from gapscope.plans import resume
from gapscope.sources.landed import read_landed_stream
from gapscope.sources.store import TableStore
from gapscope.streaming import licence_stream as ls

BATCH_STAGING_TABLE = "staging_by_batch"
# A backlog of landed files is worked off in micro-batches of at most this many files.
FILES_PER_MICRO_BATCH = 1000


def _stream_store(spark: SparkSession, landed_dir: str, output_root: str | None) -> TableStore:
    return TableStore(spark, output_root, landed_dir)


def streaming_staging(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Stage landing records continuously into an append-only sink."""
    inputs = Inputs.load(spark, landed_dir)
    store = _stream_store(spark, landed_dir, output_root)
    landed = read_landed_stream(spark, landed_dir, "licence_feed", FILES_PER_MICRO_BATCH)
    ls.stream_staging(
        landed, inputs.cities, inputs.classifier, store.path("stream_staging"), store.path("_checkpoints/stream_staging")
    ).awaitTermination()
    return store.read("stream_staging").select("record_id", *STAGING_COLUMNS)


def streaming_dedupe(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Pass every landed record on once, dropping re-delivered copies."""
    store = _stream_store(spark, landed_dir, output_root)
    landed = read_landed_stream(spark, landed_dir, "licence_feed", FILES_PER_MICRO_BATCH)
    ls.stream_dedupe(landed, store.path("stream_dedupe"), store.path("_checkpoints/stream_dedupe")).awaitTermination()
    return store.read("stream_dedupe").select(*landed.columns)


def streaming_cell_counts(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Running distinct-record counts per market cell as records stream in."""
    inputs = Inputs.load(spark, landed_dir)
    store = _stream_store(spark, landed_dir, output_root)
    landed = read_landed_stream(spark, landed_dir, "licence_feed", FILES_PER_MICRO_BATCH)
    ls.stream_cell_counts(
        landed, inputs.cities, inputs.classifier, store, "stream_cell_counts", store.path("_checkpoints/stream_cell_counts")
    ).awaitTermination()
    return store.latest("stream_cell_counts")


def streaming_daily_updates(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Licence changes per UTC day of source change time, late arrivals included."""
    store = _stream_store(spark, landed_dir, output_root)
    landed = read_landed_stream(spark, landed_dir, "licence_feed", FILES_PER_MICRO_BATCH)
    ls.stream_daily_updates(landed, store, "stream_daily_pairs", store.path("_checkpoints/stream_daily")).awaitTermination()
    return ls.daily_updates(store.latest("stream_daily_pairs"))


def streaming_current_licences(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """The current-licence table maintained continuously from the stream."""
    from gapscope.operators import history

    inputs = Inputs.load(spark, landed_dir)
    store = _stream_store(spark, landed_dir, output_root)
    landed = read_landed_stream(spark, landed_dir, "licence_feed", FILES_PER_MICRO_BATCH)
    ls.stream_current_licences(
        landed, inputs.classifier, store, "stream_current", store.path("_checkpoints/stream_current")
    ).awaitTermination()
    return history.current_view(store.latest("stream_current"))


def resume_staging_after_stop(
    spark: SparkSession, landed_dir: str, output_root: str | None = None, batches_per_commit: int = 100
) -> DataFrame:
    """Stage landed primary batches in order, resuming after a stop; batches that got
    more rows since are staged again."""
    inputs = Inputs.load(spark, landed_dir)
    store = _stream_store(spark, landed_dir, output_root)
    resume.stage_batches(
        spark,
        inputs.landed.licence_feed,
        inputs.landed.feed_batches,
        inputs.cities,
        inputs.classifier,
        store,
        BATCH_STAGING_TABLE,
        batches_per_commit,
    )
    columns = ["batch_id", "record_id", *STAGING_COLUMNS]
    rows = resume.committed_rows(store, BATCH_STAGING_TABLE)
    if rows is None:  # no batch has landed yet
        rows = kept_rows(inputs.assessed_feed(), inputs.classifier, keep=("batch_id", "record_id")).where(F.lit(False))
    return rows.select(*columns)


# Expected results as SQL (DuckDB dialect) over the landed tables.
STREAMING_STAGING_SQL = STAGED_ROWS_SQL
STREAMING_DEDUPE_SQL = "SELECT DISTINCT * FROM licence_feed"
STREAMING_CELL_COUNTS_SQL = f"""
SELECT city, zip_code, strategic_category, COUNT(DISTINCT record_id)::BIGINT AS record_count
FROM ({STAGED_ROWS_SQL}) s GROUP BY city, zip_code, strategic_category
"""
STREAMING_DAILY_UPDATES_SQL = """
SELECT CAST(source_updated_at AS DATE) AS day, COUNT(DISTINCT record_id)::BIGINT AS update_count,
       COUNT(DISTINCT license_number)::BIGINT AS licence_count
FROM licence_feed WHERE source_updated_at IS NOT NULL GROUP BY 1
"""
RESUME_STAGING_AFTER_STOP_SQL = f"""
SELECT s.* FROM ({staged_sql("SELECT * FROM licence_feed", "batch_id, record_id", "CAST(record_id AS VARCHAR)")}) s
WHERE s.batch_id IN (SELECT batch_id FROM feed_batches WHERE source = 'primary_feed' AND landed_at IS NOT NULL)
"""
