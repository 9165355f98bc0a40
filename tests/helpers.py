"""Comparison helpers: run expected-result SQL in DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDED_TABLES = ("licence_feed", "feed_pages", "feed_batches", "city_profiles", "naics_rules", "zip_profiles")


def duckdb_rows(sql: str, landed_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{landed_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return float(value)
    return value


def normalized(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, sql: str, landed_dir: str, digits: int = 9, ordered: bool = False) -> None:
    names, expected = duckdb_rows(sql, landed_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got = [tuple(_norm(v, digits) for v in row) for row in actual]
        want = [tuple(_norm(v, digits) for v in row) for row in expected]
        assert got == want
        return
    got, want = normalized(actual, digits), normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
