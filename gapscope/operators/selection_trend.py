"""Dashboard KPIs of every selection after each landing batch, from one pass over the feed.

Staged records are reduced to sums per cell, code, description and batch.  Everything
else follows their changes from batch to batch:

* A batch adds records to a cell.  It may also bring a new description of a code, after
  which every record with that code, in whichever cell, counts once more.  Running
  totals per (cell, code) take in both.
* A cell's scores change only with its competitor count, so a selection's totals change
  by the sum of its cells' changes.
* Opening days are kept as a count and a sum, which gives the mean tenure at any date.

Between changes a selection's figures are repeated for each batch.  Each window covers one
cell or selection and holds at most one row for each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.config import ALL, DAYS_PER_YEAR
from gapscope.functions.dates import utc_date
from gapscope.functions.scores import density_per_10k, opportunity_rating, opportunity_score
from gapscope.operators.keys import number_rows
from gapscope.operators.lookups import population_lookup
from gapscope.operators.scoring import CELL_KEY
from gapscope.sources.store import materialize

SUMS = ["_rows", "_dated", "_opened"]


def _batch_sums(staged: DataFrame, batches: DataFrame) -> DataFrame:
    day = F.unix_date(F.col("open_date").cast("date"))
    return (
        staged.join(batches.select("batch_id", "_batch"), "batch_id")
        .groupBy(*CELL_KEY, "naics_code", "naics_description", "_batch")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count(day).alias("_dated"), F.coalesce(F.sum(day), F.lit(0)).alias("_opened"))
    )


def _fan_out_steps(sums: DataFrame) -> DataFrame:
    """(code, category, batch, fan-out from then on) for each batch that brought a description."""
    first_seen = sums.groupBy("naics_code", "strategic_category", "naics_description").agg(F.min("_batch").alias("_batch"))
    steps = first_seen.groupBy("naics_code", "strategic_category", "_batch").agg(F.count(F.lit(1)).alias("_new"))
    so_far = Window.partitionBy("naics_code", "strategic_category").orderBy("_batch")
    return steps.select(
        F.col("naics_code").alias("_code"),
        F.col("strategic_category").alias("_category"),
        "_batch",
        F.sum("_new").over(so_far).alias("_fan_out"),
    )


def _cell_changes(sums: DataFrame) -> DataFrame:
    """What each batch adds to the weighted sums of each cell it changes."""
    own = sums.groupBy(*CELL_KEY, "naics_code", "_batch").agg(*(F.sum(c).alias(c) for c in SUMS))
    same = F.col("naics_code").eqNullSafe(F.col("_code")) & (F.col("strategic_category") == F.col("_category"))
    steps = own.select(*CELL_KEY, "naics_code").distinct().join(_fan_out_steps(sums), same).drop("_code", "_category")
    by_code = Window.partitionBy(*CELL_KEY, "naics_code").orderBy("_batch")
    events = (
        own.unionByName(steps, allowMissingColumns=True)
        .groupBy(*CELL_KEY, "naics_code", "_batch")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS), F.max("_fan_out").alias("_fan_out"))
    )
    fan_out = F.max("_fan_out").over(by_code)
    weighted = events.select(*CELL_KEY, "naics_code", "_batch", *((F.sum(c).over(by_code) * fan_out).alias(c) for c in SUMS))
    changes = weighted.select(*CELL_KEY, "_batch", *((F.col(c) - F.lag(c, 1, 0).over(by_code)).alias(c) for c in SUMS))
    return changes.where("_rows > 0").groupBy(*CELL_KEY, "_batch").agg(*(F.sum(c).alias(c) for c in SUMS))


def _score_changes(cells: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """Add how the scores of each cell change, in whole units of their last decimal."""
    by_cell = Window.partitionBy(*CELL_KEY).orderBy("_batch")
    scored = (
        cells.join(population_lookup(city_profiles), F.col("city") == F.col("_pop_city"), "left")
        .withColumn("_competitors", F.sum("_rows").over(by_cell))
        .withColumn("_pop", F.coalesce("_pop", F.lit(0)))
        .withColumn("_density", F.round(density_per_10k(F.col("_competitors"), F.col("_pop")) * 100.0, 0).cast("long"))
        .withColumn("_opportunity", F.round(opportunity_score(F.col("_pop"), F.col("_competitors")) * 10.0, 0).cast("long"))
    )

    def change(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)) - F.coalesce(F.lag(column).over(by_cell), F.lit(0))

    is_new = F.lag("_batch").over(by_cell).isNull()
    return scored.select(
        *CELL_KEY,
        "_batch",
        *SUMS,
        change("_density").alias("_density"),
        change("_opportunity").alias("_opportunity"),
        is_new.cast("long").alias("_cells"),
        (is_new & F.col("_density").isNotNull()).cast("long").alias("_dense_cells"),
    )


def selection_trend(staged: DataFrame, batches: DataFrame, city_profiles: DataFrame) -> DataFrame:
    """KPIs of every reachable selection after each batch, and the competitors it gained.

    ``staged`` are staged rows with their ``batch_id``; ``batches`` (batch_id, landed_at)
    are taken in order of landing.  Tenure is measured to the UTC day a batch landed.
    """
    order = [F.col("landed_at"), F.col("batch_id")]
    batches = materialize(number_rows(batches.select("batch_id", "landed_at"), "_batch", order), "batch-order")
    sums = materialize(_batch_sums(staged, batches), "batch-sums")
    changes = _score_changes(materialize(_cell_changes(sums), "cell-changes"), city_profiles)
    totals = [*SUMS, "_density", "_opportunity", "_cells", "_dense_cells"]
    kinds = [["city"], ["city", "zip_code"], ["city", "strategic_category"], CELL_KEY]
    selections = (
        changes.groupingSets([[F.col(c) for c in (*kind, "_batch")] for kind in kinds], *CELL_KEY, "_batch")
        .agg(*(F.sum(c).alias(c) for c in totals))
        # Cells have a ZIP and a category, so null stands for "no condition" only.
        .fillna(ALL, ["zip_code", "strategic_category"])
    )
    by_selection = Window.partitionBy(*CELL_KEY).orderBy("_batch")
    last = batches.count()
    until = F.lead("_batch", 1, last + 1).over(by_selection) - 1
    lasting = selections.select(
        *CELL_KEY,
        F.col("_batch").alias("_changed"),
        F.col("_rows").alias("_gained"),
        *(F.sum(c).over(by_selection).alias(c) for c in totals),
        until.alias("_until"),
    )
    each = lasting.withColumn("_batch", F.explode(F.sequence("_changed", "_until"))).join(batches, "_batch")
    tenure_days = F.col("_dated") * F.unix_date(utc_date("landed_at")) - F.col("_opened")
    opportunity = F.col("_opportunity") / F.col("_cells") / F.lit(10.0)
    return each.select(
        "batch_id",
        "landed_at",
        *CELL_KEY,
        F.col("_rows").alias("total_competitors"),
        F.when(F.col("_batch") == F.col("_changed"), F.col("_gained")).otherwise(0).alias("competitor_change"),
        F.coalesce(F.try_divide("_density", "_dense_cells") / F.lit(100.0), F.lit(0.0)).alias("avg_density"),
        opportunity.alias("avg_opportunity"),
        F.coalesce(F.try_divide(tenure_days, F.col("_dated")) / F.lit(DAYS_PER_YEAR), F.lit(0.0)).alias("avg_tenure_years"),
        opportunity_rating(opportunity).alias("opportunity_rating"),
    )
