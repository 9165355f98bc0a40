"""Dashboard answers from the stored warehouse, without reading the landed feed.

Any session that sees the output root can ask; nothing has to be registered first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.config import ALL, DEFAULT_AS_OF
from gapscope.functions.dates import days_between
from gapscope.jobs import market
from gapscope.operators import explore, warehouse
from gapscope.operators.scoring import CELL_KEY
from gapscope.sources.store import TableStore

# (city, ZIP, category) as clicked.
EXAMPLE_CLICKS = (
    ("BRIMSTEAD", ALL, ALL),
    ("ALDERMOOR", "93021", "Food & Drink"),
    ("KESTWICK", "93021", "Retail Shops"),
    ("QUELLBROOK", "93041", "Traders' Halls"),
)
# The same for the map and the directory.
EXAMPLE_LISTINGS = (
    ("BRIMSTEAD", ALL, ALL),
    ("ALDERMOOR", "93041", ALL),
    ("KESTWICK", ALL, "Retail Shops"),
    ("QUELLBROOK", "93041", "Traders' Halls"),
)


def query_warehouse(spark: SparkSession, store: TableStore, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the stored tables, named like ``{market_gap}``.

    Values go into ``args`` and stand in the text as ``:name``, never as text themselves.
    """
    return spark.sql(sql, args=args, **market.stored_warehouse(store))


def answer_clicks(clicks: DataFrame, tables: dict[str, DataFrame], as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Filter options, selection in force and headline figures of each click.

    ``clicks`` has columns click, city, clicked_zip and clicked_category.  A value that is
    not on offer counts as "All"; clicks on unknown cities have no row.
    """
    gap = tables[market.MARKET_GAP_VIEW].join(clicks, "city", "left_semi")
    listing = warehouse.star_join(
        tables["fact_market_activity"],
        tables["dim_locations"].join(clicks, "city", "left_semi"),
        tables["dim_industries"],
    )
    tenure = listing.groupBy(*CELL_KEY).agg(
        F.count("open_date").alias("dated_rows"), F.sum(days_between(as_of, "open_date")).alias("tenure_days")
    )
    kpis = explore.all_selection_kpis(gap.join(tenure, CELL_KEY))
    zips = gap.groupBy("city").agg(F.sort_array(F.collect_set("zip_code")).alias("_zips"))
    categories = (
        explore.facet_categories(gap)
        .groupBy("city", "zip_code")
        .agg(F.sort_array(F.collect_set("strategic_category")).alias("_categories"))
    )

    def offered(options: str, clicked: str):
        return F.when(F.array_contains(options, F.col(clicked)), F.col(clicked)).otherwise(F.lit(ALL))

    chosen = (
        clicks.join(zips, "city")
        .withColumn("zip_code", offered("_zips", "clicked_zip"))
        .join(categories, ["city", "zip_code"])
        .withColumn("strategic_category", offered("_categories", "clicked_category"))
    )
    return chosen.join(kpis, CELL_KEY).select(
        "click",
        "city",
        F.concat(F.array(F.lit(ALL)), "_zips").alias("zip_options"),
        "zip_code",
        F.concat(F.array(F.lit(ALL)), "_categories").alias("category_options"),
        "strategic_category",
        *kpis.columns[len(CELL_KEY) :],
    )


def list_clicks(clicks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The businesses behind each click, newest licence first, from the stored tables.

    ``clicks`` is as for :func:`answer_clicks`, but values are taken as clicked.  Only the
    folders of the clicked locations are read from the fact table.
    """

    def chosen(clicked: str, value: str):
        return (F.col(clicked) == ALL) | (F.col(clicked) == F.col(value))

    places = tables["dim_locations"].join(clicks, "city").where(chosen("clicked_zip", "zip_code"))
    # At most as many as the clicked cities have ZIP codes.
    keys = [row.location_key for row in places.select("location_key").distinct().collect()]
    industries = tables["dim_industries"].select("industry_key", "strategic_category")
    listing = (
        tables["fact_market_activity"]
        .where(F.col("location_key").isin(keys))
        .join(places.select("click", "location_key", "city", "zip_code", "clicked_category"), "location_key")
        .join(industries, "industry_key")
        .where(chosen("clicked_category", "strategic_category"))
    )
    newest = [F.desc_nulls_last("open_date"), F.asc_nulls_last("business_name"), "fact_key"]
    return listing.orderBy("click", *newest).select("click", *explore.LISTING_COLUMNS)


def _clicked(spark: SparkSession, clicks) -> DataFrame:
    rows = [(number, *click) for number, click in enumerate(clicks, 1)]
    return spark.createDataFrame(rows, "click int, city string, clicked_zip string, clicked_category string")


def dashboard_listings(
    spark: SparkSession, landed_dir: str, output_root: str | None = None, clicks=EXAMPLE_LISTINGS
) -> DataFrame:
    """Build the warehouse, then list the businesses behind dashboard clicks from what it stored."""
    market.build_warehouse(spark, landed_dir, output_root)
    return list_clicks(_clicked(spark, clicks), market.stored_warehouse(TableStore(spark, output_root, landed_dir)))


def dashboard_session(
    spark: SparkSession, landed_dir: str, output_root: str | None = None, clicks=EXAMPLE_CLICKS
) -> DataFrame:
    """Build the warehouse, then answer dashboard clicks from what it stored."""
    market.build_warehouse(spark, landed_dir, output_root)
    return answer_clicks(_clicked(spark, clicks), market.stored_warehouse(TableStore(spark, output_root, landed_dir)))
