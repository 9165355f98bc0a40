"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums, so a change only has to add its difference: an inserted document adds
its tokens, a deleted one subtracts them, and a revised count does both.  Each batch of
changes is reduced to one small table of differences, written to a folder of its own and
committed by Spark's success marker.  A batch that was committed is never applied again,
and one that failed half-way leaves nothing that counts, so batches can be repeated
safely.  The totals are the sum of all committed batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tokens import TextEncoder, byte_slices
from gapscope.sources.store import path_exists

KEYS = ("source", "lang", "tokenizer")
DIFFERENCES = "source STRING, lang STRING, tokenizer STRING, documents BIGINT, tokens BIGINT"


def _token_counter(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            for part in byte_slices(batch, 3):
                tokens = np.fromiter((len(ids) for ids in encoder.encode(part.column(3))), dtype=np.int64, count=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(tokens)], names=["doc_id", "source", "lang", "tokens"]
                )

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, source, lang, tokens) of every row; a null text has no tokens."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", "lang", "text")
    return rows.mapInArrow(_token_counter(tokenizer_file), "doc_id BIGINT, source STRING, lang STRING, tokens BIGINT")


class TokenTotals:
    """Totals stored under ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def apply(self, batch_id: int, changes: DataFrame) -> bool:
        """Add a batch of changes; false if it had been committed before.

        ``changes`` has source, lang, tokenizer, tokens and ``sign``: 1 for a count that
        now holds and -1 for one that no longer does.  Null keys are keys of their own;
        null counts are zero.
        """
        folder = f"{self.root}/batch={int(batch_id)}"
        if path_exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        differences = changes.groupBy(*KEYS).agg(
            F.sum("sign").cast("bigint").alias("documents"),
            F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("bigint").alias("tokens"),
        )
        differences.coalesce(1).write.mode("overwrite").parquet(folder)
        return True

    def _committed(self) -> list[str]:
        """Folders of the batches that were written to their end."""
        context = self.spark.sparkContext
        markers = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch=*/_SUCCESS")
        found = markers.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(markers)
        return [str(marker.getPath().getParent()) for marker in found or ()]

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens); groups that have become empty
        are left out."""
        batches = self._committed()
        if not batches:
            return self.spark.createDataFrame([], DIFFERENCES)
        committed = self.spark.read.schema(DIFFERENCES).parquet(*batches)
        sums = committed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")
