"""Connected components of a link table, by alternating star contraction.

Every round re-links each node's larger neighbours to its smallest one, then each
node's smaller neighbours among themselves.  The links keep connecting the same
nodes while they turn into stars around each component's smallest node, usually
within a handful of rounds and without ever holding one component in one task: a
hot node is reduced by partial aggregation, and adaptive execution splits its join.
It splits only joins of two plain shuffles, so the smallest neighbours are written first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gapscope.sources.store import delete_path, write_scratch


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that is linked to a smaller one.

    ``component`` is the smallest node reachable.  Smallest nodes and nodes without
    links have no row.  Links to oneself and links with a null end count for nothing.
    """
    first = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
        .toDF("u", "v", "whole")
        .where("whole AND u <> v")
        .select("u", "v")
        .distinct()
    )
    edges, path, seen = _write(first)
    while seen["n"]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least, least_path = write_scratch(
            both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least"
        )
        outer = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        nearest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after, after_path, now = _write(inner.unionByName(nearest.toDF("u", "v")).distinct())
        delete_path(links.sparkSession, path)
        delete_path(links.sparkSession, least_path)
        settled = now == seen
        edges, path, seen = after, after_path, now
        if settled:
            break
    return edges.toDF("node", "component")


def _write(edges: DataFrame) -> tuple[DataFrame, str, dict]:
    """Write the links once; with them, their number and an order-free checksum."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    written, path = write_scratch(edges.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("sum")), "links")
    return written, path, seen.get
