"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapscope.functions.classify import Rule, category_of, matched_priority
from gapscope.functions.dates import parse_open_date, utc_date
from gapscope.functions.geo import jitter_offsets
from gapscope.functions.scores import density_per_10k, exact_mean, gap_status, msi_score, opportunity_rating, opportunity_score, rnd
from gapscope.functions.text import clean_zip, name_key, strip, upper_strip

RULES = (
    Rule(1, "exact", "611620", "Kids"),
    Rule(2, "exact", "611610", "Kids"),
    Rule(16, "prefix", "722", "Food"),
    Rule(17, "prefix", "44", "Retail"),
    Rule(18, "prefix", "45", "Retail"),
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace_only_at_edges(spark):
    values = ["  a b  ", "\t x　", " y ", "", "   ", None, "z​"]
    assert _one(spark, strip, values) == ["a b", "x", "y", "", "", None, "z​"]
    assert _one(spark, upper_strip, [" seattle\t", None]) == ["SEATTLE", None]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("98101", "98101"),
        ("98101-1234", "98101"),
        ("WA 98101", "98101"),
        ("Suite 12, 98101", "12981"),
        ("02134", "02134"),
        ("981", None),
        ("2134", None),
        ("", None),
        (None, None),
        ("none", None),
        ("98101.0", "98101"),
        ("９８１０１", None),  # full-width digits are not digits here
        ("n/a", None),
    ],
)
def test_clean_zip(spark, raw, expected):
    assert _one(spark, clean_zip, [raw]) == [expected]


@pytest.mark.parametrize(
    "code,category,priority",
    [
        ("611620", "Kids", 1),
        ("44", "Retail", 17),
        ("459999", "Retail", 18),
        ("45abc", "Retail", 18),
        ("72", "Other Local Services", None),
        ("6116201", "Other Local Services", None),
        ("611620.0", "Other Local Services", None),
        ("722511", "Food", 16),
        ("", "Other Local Services", None),
        (None, "Other Local Services", None),
    ],
)
def test_classification_first_match_wins(spark, code, category, priority):
    assert _one(spark, lambda c: category_of(c, RULES, "Other Local Services"), [code]) == [category]
    assert _one(spark, lambda c: matched_priority(c, RULES), [code]) == [priority]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2020-03-04T00:00:00.000", dt.date(2020, 3, 4)),
        ("2020-03-04", dt.date(2020, 3, 4)),
        ("2020-03-04T13:45", dt.date(2020, 3, 4)),
        ("20200304", dt.date(2020, 3, 4)),
        ("3/4/2020", dt.date(2020, 3, 4)),
        ("03/04/2020", dt.date(2020, 3, 4)),
        ("12/31/2031", dt.date(2031, 12, 31)),
        ("2020-02-30", None),
        ("20200230", None),
        ("2/30/2020", None),
        ("2020-1-5", None),
        ("junk", None),
        ("TBD", None),
        ("", None),
        (None, None),
        ("2020-03-04 ", None),
    ],
)
def test_open_date_layouts(spark, raw, expected):
    assert _one(spark, parse_open_date, [raw]) == [expected]


def test_utc_date_ignores_session_zone(spark):
    instant = int(dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    df = spark.range(1).select(F.timestamp_seconds(F.lit(instant)).alias("ts"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_date(F.col("ts")).alias("d")).first().d
        # 23:30 UTC on Jan 31 stays Jan 31 whatever the session zone.
        assert got == dt.date(2026, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_name_key(spark):
    assert _one(spark, name_key, [" Noodle\t\tStop ", "NOODLE STOP", "  ", None]) == ["noodle stop", "noodle stop", None, None]


def test_jitter_is_bounded_and_repeatable(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    lat, lon = jitter_offsets(F.col("k"))
    rows = df.select(lat.alias("a"), lon.alias("b")).collect()
    assert all(-0.004 <= r.a < 0.004 and -0.004 <= r.b < 0.004 for r in rows)
    again = df.repartition(7).select("k", lat.alias("a")).orderBy(F.col("k").cast("long")).collect()
    assert [r.a for r in again] == [r.a for r in rows]


def test_rounding_is_on_the_double_value(spark):
    df = spark.createDataFrame([(201.0 / 200.0, 2.5, -2.5)], "x double, y double, z double")
    row = df.select(rnd(F.col("x"), 2).alias("x"), rnd(F.col("y"), 0).alias("y"), rnd(F.col("z"), 0).alias("z")).first()
    assert (row.x, row.y, row.z) == (1.0, 3.0, -3.0)


def test_gap_status_boundaries_and_scores(spark):
    # One category with cells of 1999 and 3001 competitors: average 2500.
    df = spark.createDataFrame([(1999, 2500.0, 0), (3001, 2500.0, 14000), (0, 0.0, 5)], "n long, avg double, pop int")
    rows = df.select(
        msi_score(F.col("n"), F.col("avg")).alias("msi"),
        gap_status(F.col("n") / F.nullif(F.col("avg"), F.lit(0.0))).alias("status"),
        opportunity_score(F.col("pop"), F.col("n")).alias("opp"),
        density_per_10k(F.col("n"), F.col("pop")).alias("density"),
    ).collect()
    assert (rows[0].msi, rows[0].status) == (0.8, "High Opportunity")
    assert (rows[1].msi, rows[1].status) == (1.2, "Highly Saturated")
    assert rows[0].opp == 0.0 and rows[0].density is None
    assert rows[2].msi is None and rows[2].status == "Highly Saturated"


def test_opportunity_rating_thresholds(spark):
    got = _one(spark, opportunity_rating, [5000.0, 4999.9, 1000.0, 200.0, 199.9], "double")
    assert got == ["Excellent", "Good", "Good", "Fair", "Saturated"]


def test_exact_mean_skips_nulls(spark):
    df = spark.createDataFrame([(0.26,), (0.11,), (None,)], "d double")
    assert df.agg(exact_mean(F.col("d"), 2).alias("m")).first().m == pytest.approx(0.185)
    empty = spark.createDataFrame([(None,)], "d double")
    assert empty.agg(exact_mean(F.col("d"), 2).alias("m")).first().m is None
