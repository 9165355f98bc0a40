"""Text cleaning as native column expressions (no Python on the row path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscope.config import UNICODE_WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def upper_strip(c: Column | str) -> Column:
    """Strip, then upper-case (city names, statuses)."""
    return F.upper(strip(c))


def clean_zip(c: Column | str) -> Column:
    """First five ASCII digits of the value, or null when it has fewer than five.

    Non-ASCII digits (for example full-width ones) are not digits here, and short
    codes are never zero-padded.
    """
    digits = F.substring(F.regexp_replace(_col(c), "[^0-9]", ""), 1, 5)
    return F.when(F.length(digits) == 5, digits)


def name_key(c: Column | str) -> Column:
    """Comparison key of a trading name: stripped, lower-cased, inner white-space
    runs collapsed to one space; null when nothing is left.

    ``(?U)\\s`` is Java's Unicode White_Space class, the same set as
    :data:`UNICODE_WHITESPACE`.
    """
    key = F.lower(F.regexp_replace(strip(c), r"(?U)\s+", " "))
    return F.nullif(key, F.lit(""))


def blank(c: Column | str) -> Column:
    """True when a non-null text value is empty after stripping."""
    return strip(c) == ""
