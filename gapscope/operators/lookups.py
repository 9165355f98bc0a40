"""Small lookup tables: city profiles and industry classification rules.

Classification rules are kept by hand.  They are collected once and compiled into a
column expression, which works alike in batches and in streams.

City lookups are joined without broadcast hints.  Spark's planner broadcasts a
join side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (file statistics for the landed
lookups), and adaptive execution re-checks sizes measured at run time for
computed sides; anything bigger is joined with a shuffle.  Hints are kept for
tables whose size is bounded by construction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.config import DEFAULT_CATEGORY
from gapscope.functions.classify import Rule, category_of, matched_priority, rules_from_rows


@dataclass
class Classifier:
    """Applies the classification rules."""

    rules: tuple[Rule, ...]
    default: str = DEFAULT_CATEGORY

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "Classifier":
        return cls(rules_from_rows(rules_df.collect()))

    def category(self, code: Column) -> Column:
        return category_of(code, self.rules, self.default)

    def priority(self, code: Column) -> Column:
        return matched_priority(code, self.rules)

    def classify(
        self, df: DataFrame, code_col: str, out_col: str = "strategic_category", priority_col: str | None = None
    ) -> DataFrame:
        """Add the category (and optionally the deciding priority) of ``df[code_col]``."""
        df = df.withColumn(out_col, self.category(F.col(code_col)))
        return df.withColumn(priority_col, self.priority(F.col(code_col))) if priority_col else df


def city_lookup(city_profiles: DataFrame, in_scope_only: bool = True) -> DataFrame:
    """City name, centroid and population (in-scope cities only by default)."""
    cities = city_profiles
    if in_scope_only:
        cities = cities.where(F.col("in_scope"))
    return cities.select(
        F.col("city").alias("_lookup_city"),
        F.col("centroid_lat").alias("_centroid_lat"),
        F.col("centroid_lon").alias("_centroid_lon"),
        F.col("population").alias("_population"),
    )


def population_lookup(city_profiles: DataFrame) -> DataFrame:
    """(city, estimated_population) with unknown populations as 0."""
    return city_profiles.select(
        F.col("city").alias("_pop_city"),
        F.coalesce(F.col("population"), F.lit(0)).cast("int").alias("_pop"),
    )
