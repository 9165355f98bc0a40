"""Shared setup of the jobs: landed tables, lookups and staged rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.operators.lookups import Classifier, city_lookup
from gapscope.operators.staging import assess, kept_rows, licence_feed_roles
from gapscope.sources.landed import Landed

log = logging.getLogger("gapscope")


@dataclass
class Inputs:
    landed: Landed
    cities: DataFrame
    classifier: Classifier

    @classmethod
    def load(cls, spark: SparkSession, landed_dir: str) -> "Inputs":
        landed = Landed(spark, landed_dir)
        return cls(landed, city_lookup(landed.city_profiles), Classifier.from_table(landed.naics_rules))

    @property
    def city_profiles(self) -> DataFrame:
        return self.landed.city_profiles

    def assessed_feed(self, feed: DataFrame | None = None) -> DataFrame:
        feed = self.landed.licence_feed if feed is None else feed
        return assess(licence_feed_roles(feed), self.cities)

    def staged_feed(self, feed: DataFrame | None = None) -> DataFrame:
        return kept_rows(self.assessed_feed(feed), self.classifier)


def staged_active(staged: DataFrame) -> DataFrame:
    """Staged rows whose licence status is ACTIVE."""
    return staged.where(F.col("status") == F.lit("ACTIVE"))

