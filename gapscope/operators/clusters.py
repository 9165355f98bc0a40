"""Spatial hotspots: where competitors concentrate within each city.

Points are snapped to a grid of ``cell_degrees``.  Grid cells holding at least
``min_points`` businesses are *dense*; dense cells touching each other (sides or
corners) form one hotspot.  Adjacency is expressed as shared 2x2 blocks (two
cells touch exactly when some 2x2 block contains both), so hotspots are the
connected components of a cell-to-block link table, found with the same
distributed label propagation as entity resolution.  Nothing is collected, and
the work scales with the number of occupied cells, not with pairs of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscope.operators.entities import connected_components

CELL_DEGREES = 0.0005
MIN_POINTS = 5


def grid_cells(points: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    located = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    gridded = located.select(
        "city",
        "strategic_category",
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("long").alias("gx"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("long").alias("gy"),
    )
    return gridded.groupBy("city", "gx", "gy").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("latitude").alias("lat_sum"),
        F.sum("longitude").alias("lon_sum"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
    )


def hotspot_clusters(
    points: DataFrame, cell_degrees: float = CELL_DEGREES, min_points: int = MIN_POINTS
) -> DataFrame:
    """One row per hotspot: city, hotspot_id (1.. per city, largest first),
    cell and point counts, centre and bounding box, and its leading category."""
    cells = grid_cells(points, cell_degrees)
    dense = cells.where(F.col("points") >= min_points).withColumn(
        "cell_id", F.concat_ws("|", "city", F.col("gx").cast("string"), F.col("gy").cast("string"))
    )
    blocks = dense.select(
        "cell_id",
        F.explode(
            F.array(
                *[
                    F.concat_ws("|", "city", (F.col("gx") - dx).cast("string"), (F.col("gy") - dy).cast("string"))
                    for dx in (0, 1)
                    for dy in (0, 1)
                ]
            )
        ).alias("link_key"),
    )
    labels = connected_components(dense.select("cell_id"), blocks, node="cell_id")
    clustered = dense.join(labels, "cell_id")
    hotspots = clustered.groupBy("city", "label").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.sum("points").cast("long").alias("point_count"),
        (F.sum("lat_sum") / F.sum("points")).alias("center_lat"),
        (F.sum("lon_sum") / F.sum("points")).alias("center_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
    )
    # Leading category: points of each category inside the hotspot's cells.
    cell_of_point = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.concat_ws(
            "|",
            "city",
            F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("long").cast("string"),
            F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("long").cast("string"),
        ).alias("cell_id"),
        "strategic_category",
    )
    per_category = (
        cell_of_point.join(labels, "cell_id")
        .groupBy("label", "strategic_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("label")
        .agg(F.max_by("strategic_category", F.struct("n", F.col("strategic_category"))).alias("top_category"))
    )
    ranked = hotspots.join(per_category, "label").withColumn(
        "hotspot_id",
        F.row_number().over(Window.partitionBy("city").orderBy(F.desc("point_count"), F.asc("label"))).cast("int"),
    )
    return ranked.select(
        "city",
        "hotspot_id",
        "cell_count",
        "point_count",
        "center_lat",
        "center_lon",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
        "top_category",
    )
