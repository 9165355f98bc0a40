"""Structured Streaming over the landing feed.

Every function takes a *streaming* DataFrame with the licence-feed schema (a
file source over a landing folder, a message bus, ...) and returns a started
query that writes to a sink and keeps its progress in a checkpoint folder, so a
stopped query restarts exactly where it left off.

* staging and de-duplication are append-only and write to file sinks, which are
  exactly-once together with the checkpoint;
* running counts are stateful aggregations in update mode, stored per micro-batch as new
  values of their keys (see :meth:`TableStore.upsert`);
* the current-licence table is merged with each micro-batch and needs no other state.

No watermark is used: the contracts require counting rows however late they
arrive, so state is kept per key (RocksDB state store recommended at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapscope.functions.dates import utc_date
from gapscope.operators import history
from gapscope.operators.lookups import Classifier
from gapscope.operators.staging import assess, kept_rows, licence_feed_roles
from gapscope.sources.store import TableStore, materialize, scratch_scope

def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_staging(
    landed: DataFrame, cities: DataFrame, classifier: Classifier, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stage records as they land and append them to a Parquet sink."""
    staged = kept_rows(assess(licence_feed_roles(landed), cities), classifier)
    return _start(staged.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


def stream_dedupe(landed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each record id on once, the first time it arrives."""
    first_seen = landed.dropDuplicates(["record_id"])
    return _start(
        first_seen.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now
    )


def stream_cell_counts(
    landed: DataFrame,
    cities: DataFrame,
    classifier: Classifier,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running distinct-record counts per (city, ZIP, category), no fan-out."""
    staged = kept_rows(assess(licence_feed_roles(landed.dropDuplicates(["record_id"])), cities), classifier)
    counts = staged.groupBy("city", "zip_code", "strategic_category").agg(F.count(F.lit(1)).alias("record_count"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        store.upsert(table, batch, ["city", "zip_code", "strategic_category"])

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def stream_daily_updates(
    landed: DataFrame, store: TableStore, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct records per (UTC change day, licence), however late they land.

    :func:`daily_updates` turns the kept table into per-day figures.
    """
    dated = landed.where(F.col("source_updated_at").isNotNull()).dropDuplicates(["record_id"])
    pairs = dated.groupBy(utc_date("source_updated_at").alias("day"), "license_number").agg(
        F.count(F.lit(1)).alias("records")
    )

    def merge(batch: DataFrame, epoch_id: int) -> None:
        store.upsert(table, batch, ["day", "license_number"])

    return _start(pairs.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def daily_updates(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("day").agg(
        F.sum("records").cast("long").alias("update_count"),
        F.count(F.lit(1)).alias("licence_count"),
    )


def stream_current_licences(
    landed: DataFrame,
    classifier: Classifier,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current state of every licence as versions stream in, in any order.

    Each micro-batch is reduced to one row per licence, merged with the stored rows of
    the same licences, and upserted.  The stored table is the only state, and merging a
    micro-batch again after a restart changes nothing.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        arrived = history.merge_current(history.licence_versions(batch, classifier))
        if store.commits(table):
            with scratch_scope(batch.sparkSession):
                arrived = materialize(arrived, "arrived-licences")
                known = store.latest(table).join(arrived.select("license_number"), "license_number", "left_semi")
                store.upsert(table, history.merge_current(arrived, known), ["license_number"])
        else:
            store.upsert(table, arrived, ["license_number"])

    return _start(landed.writeStream.foreachBatch(merge), checkpoint, available_now)
