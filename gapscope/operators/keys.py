"""Dense surrogate keys 1..N without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window sends every row to a single
task.  Instead each row is tagged with its partition id and its position inside
that partition, the tagged rows are written once (so the tags never change when
a stage is recomputed), the per-partition row counts are turned into starting
offsets, and key = offset + position + 1.  Only the offsets table (one row per
partition) is broadcast.

With ``order_by`` the rows are first range-partitioned and sorted, so partition
order follows the sort order and the keys do too.  Range partitioning samples the
key distribution, so a hot value does not make one partition hold everything
unless the ordering columns are identical on those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.sources.store import materialize

_PART = "_key_part"
_POS = "_key_pos"


def number_rows(
    df: DataFrame, key: str, order_by: list[Column] | None = None, deterministic_input: bool = False
) -> DataFrame:
    """``df`` with a first column ``key`` numbering its rows 1..N.

    Without ``order_by`` the numbering follows no particular order but every row
    gets exactly one key.

    ``deterministic_input=True`` (only without ``order_by``) says that ``df`` is
    a scan of written files followed by narrow steps only (filters, projections,
    broadcast joins).  Its partitions and row order are then the same every time
    it is computed, including task retries, so the tags are not written first.
    """
    columns = df.columns
    work = df.orderBy(*order_by) if order_by else df
    tagged = work.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    )
    stable = tagged if (deterministic_input and not order_by) else materialize(tagged, "keys")
    counts = stable.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        _PART,
        (F.sum("_rows").over(Window.orderBy(_PART)) - F.col("_rows")).alias("_offset"),
    )
    # Positions restart in every partition: the id is (partition << 33) + position.
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return stable.join(F.broadcast(offsets), _PART).select(
        (F.col("_offset") + position + F.lit(1)).cast("long").alias(key), *columns
    )
