"""Each row together with the next one in id order, without one global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of ids per shuffle partition.
RANGES_PER_PARTITION = 8


def with_next_row(rows: DataFrame, id_column: str, columns: list[str], name: str) -> DataFrame:
    """Add ``name``, a struct of the ``columns`` of the row with the next smaller id;
    the row with the smallest id gets the one with the largest.

    Ids are cut into ranges that end at ids that occur.  The largest row of a range is
    also sent to the range above it, so every row finds its neighbour in its own range
    and texts are shuffled once.  Null ids come last; rows that repeat an id follow one
    another in the order of ``columns``.
    """
    spark = rows.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(2**63)))
    cuts = [i / ranges for i in range(1, ranges)]
    found = rows.select(key.alias("k")).agg(F.percentile_approx("k", cuts, 20 * ranges).alias("cuts"), F.max("k").alias("top")).first()
    if found.top is None:
        return rows.withColumn(name, F.lit(None).cast(rows.select(F.struct(*columns)).schema[0].dataType))
    ends = sorted({*found.cuts, found.top})
    bounds = F.array(*map(F.lit, ends)) if len(ends) < 50 else F.lit(ends)
    own = F.size(F.filter(bounds, lambda end: end < F.col("_key")))
    copies = F.when(
        F.array_contains(bounds, F.col("_key")),
        F.array(
            F.struct(F.col("_own").alias("range"), F.lit(False).alias("copy")),
            F.struct(((F.col("_own") + 1) % len(ends)).alias("range"), F.lit(True).alias("copy")),
        ),
    ).otherwise(F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("copy"))))
    order = Window.partitionBy("_to.range").orderBy("_to.copy", F.desc("_key"), *columns)
    return (
        rows.withColumn("_key", key)
        .withColumn("_own", own)
        .withColumn("_to", F.explode(copies))
        .withColumn(name, F.lead(F.struct(*columns)).over(order))
        .where("NOT _to.copy")
        .drop("_key", "_own", "_to")
    )
