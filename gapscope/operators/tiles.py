"""Business counts per map tile, so that a density map can show any number of businesses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.operators.scoring import with_fan_out
from gapscope.sources.store import materialize

REGION_ZOOM, STREET_ZOOM = 8, 16


def map_tiles(staged: DataFrame) -> DataFrame:
    """(zoom, tile_x, tile_y, strategic_category, business_count) in the usual web-map grid.

    Businesses are counted once, in the smallest tiles; larger tiles add up their parts.
    Records count with the industry fan-out; those without a position are left out.
    """
    tiles = float(1 << STREET_ZOOM)
    latitude = F.radians("latitude")
    x = F.floor(F.lit(tiles) * (F.col("longitude") + 180.0) / 360.0)
    y = F.floor(F.lit(tiles) * (1.0 - F.ln(F.tan(latitude) + 1.0 / F.cos(latitude)) / math.pi) / 2.0)
    # Descriptions count for the fan-out wherever their records are.
    counts = staged.groupBy(
        x.cast("int").alias("_x"), y.cast("int").alias("_y"), "naics_code", "naics_description", "strategic_category"
    ).agg(F.count(F.lit(1)).alias("_n"))
    smallest = (
        with_fan_out(materialize(counts, "tile-counts"))
        .where("_x IS NOT NULL AND _y IS NOT NULL")
        .groupBy("_x", "_y", "strategic_category")
        .agg(F.sum(F.col("_n") * F.col("_k")).alias("_n"))
    )
    levels = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(REGION_ZOOM), F.lit(STREET_ZOOM))))
    return levels.groupBy(
        "zoom",
        F.expr(f"shiftright(_x, {STREET_ZOOM} - zoom)").alias("tile_x"),
        F.expr(f"shiftright(_y, {STREET_ZOOM} - zoom)").alias("tile_y"),
        "strategic_category",
    ).agg(F.sum("_n").alias("business_count"))
