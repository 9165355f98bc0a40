"""Generated batches of odd strings, compared with plain-Python versions of the
same rules (one Spark job per batch)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapscope.config import UNICODE_WHITESPACE
from gapscope.functions.dates import parse_open_date
from gapscope.functions.text import clean_zip, name_key, strip

ALPHABET = "0123456789０１２３" + UNICODE_WHITESPACE + "aZé-/T:.,"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def _python_zip(s):
    if s is None:
        return None
    digits = "".join(c for c in s if "0" <= c <= "9")[:5]
    return digits if len(digits) == 5 else None


def _python_date(s):
    if s is None:
        return None
    for pattern, parts in (
        (r"^(\d{4})-(\d{2})-(\d{2})(T\d{2}:\d{2}(:\d{2}([.]\d{1,9})?)?)?$", (1, 2, 3)),
        (r"^(\d{4})(\d{2})(\d{2})$", (1, 2, 3)),
        (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 1, 2)),
    ):
        m = re.match(pattern, s, flags=re.ASCII)
        if m:
            y, mo, d = (int(m.group(i)) for i in parts)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


def _python_name_key(s):
    if s is None:
        return None
    key = re.sub(f"[{re.escape(UNICODE_WHITESPACE)}]+", " ", s.strip(UNICODE_WHITESPACE)).lower()
    return key or None


def _compare(spark, values, expr, python_rule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.out for r in df.select("i", expr(F.col("v")).alias("out")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_rule(v), (v, got[i], python_rule(v))


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=40, max_size=120)
date_like = st.lists(
    st.one_of(
        st.none(),
        st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
        st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
        st.builds(lambda y, m, d: f"{m}/{d}/{y:04d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
        st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}T00:00:00.000", st.integers(1000, 2999), st.integers(1, 12), st.integers(1, 31)),
        st.text(alphabet="0123456789-/T:. ", max_size=12),
    ),
    min_size=40,
    max_size=120,
)


@SETTINGS
@given(values=texts)
def test_strip_matches_python(spark, values):
    _compare(spark, values, strip, lambda s: None if s is None else s.strip(UNICODE_WHITESPACE))


@SETTINGS
@given(values=texts)
def test_clean_zip_matches_python(spark, values):
    _compare(spark, values, clean_zip, _python_zip)


@SETTINGS
@given(values=texts)
def test_name_key_matches_python(spark, values):
    _compare(spark, values, name_key, _python_name_key)


@SETTINGS
@given(values=date_like)
def test_open_dates_match_python(spark, values):
    _compare(spark, values, parse_open_date, _python_date)
