"""Landed input tables, always read with their declared schemas (no inference).

``landed_dir`` is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Reading with a declared schema keeps column order and types
stable however the files were written, and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LICENCE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("license_number", T.StringType()),
        T.StructField("ubi", T.StringType()),
        T.StructField("trade_name", T.StringType()),
        T.StructField("business_legal_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("naics_code", T.StringType()),
        T.StructField("naics_description", T.StringType()),
        T.StructField("license_start_date", T.StringType()),
        T.StructField("license_status", T.StringType()),
    ]
)

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("declared_records", T.LongType()),
    ]
)

CITY_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("centroid_lat", T.DoubleType()),
        T.StructField("centroid_lon", T.DoubleType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("in_scope", T.BooleanType()),
        T.StructField("zip_codes", T.ArrayType(T.StringType())),
    ]
)

NAICS_RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.LongType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("code_value", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

ZIP_PROFILES_SCHEMA = T.StructType(
    [T.StructField("zip_code", T.StringType()), T.StructField("population", T.IntegerType())]
)

SCHEMAS = {
    "licence_feed": LICENCE_FEED_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "feed_batches": FEED_BATCHES_SCHEMA,
    "city_profiles": CITY_PROFILES_SCHEMA,
    "naics_rules": NAICS_RULES_SCHEMA,
    "zip_profiles": ZIP_PROFILES_SCHEMA,
}

PRIMARY_FEED = "primary_feed"


def read_landed(spark: SparkSession, landed_dir: str, table: str) -> DataFrame:
    """One landed table as a DataFrame with its declared schema."""
    path = f"{landed_dir.rstrip('/')}/{table}.parquet"
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_landed_stream(spark: SparkSession, landed_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of files, with its declared schema.

    A table stored as a folder of files streams file by file; a table stored as
    one file is picked out of the landing folder by name.
    """
    path = f"{landed_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(landed_dir)
    return reader.parquet(path)


@dataclass
class Landed:
    """The landed tables of one folder, read lazily."""

    spark: SparkSession
    landed_dir: str

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.landed_dir, name)

    @property
    def licence_feed(self) -> DataFrame:
        return self.table("licence_feed")

    @property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @property
    def feed_batches(self) -> DataFrame:
        return self.table("feed_batches")

    @property
    def city_profiles(self) -> DataFrame:
        return self.table("city_profiles")

    @property
    def naics_rules(self) -> DataFrame:
        return self.table("naics_rules")
