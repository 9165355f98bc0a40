"""Licence start dates arrive as free text in several layouts.

Accepted forms: ``yyyy-MM-dd`` (optionally followed by ``T`` and a time of day),
``yyyyMMdd`` and ``M/d/yyyy`` (one- or two-digit month and day).  Every row tries
every form, so a file that mixes layouts parses fully.  Impossible calendar days
(February 30), other text, empty text and null give null.  Parsing is strict and
independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"
COMPACT_DATE = r"^[0-9]{8}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_open_date(c: Column | str) -> Column:
    """Calendar day named by the text, as a DATE; null when unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    iso = F.regexp_extract(c, ISO_DATE, 1)
    return F.coalesce(
        F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(F.when(c.rlike(COMPACT_DATE), c), "yyyyMMdd"),
        F.try_to_date(F.when(c.rlike(US_DATE), c), "M/d/yyyy"),
    )


def parse_open_timestamp(c: Column | str) -> Column:
    """The parsed day at midnight, as a zone-less timestamp."""
    return parse_open_date(c).cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def days_between(as_of: _dt.date | Column, day: Column | str) -> Column:
    """Whole days from ``day`` to ``as_of`` (negative when ``day`` is later)."""
    day = F.col(day) if isinstance(day, str) else day
    end = F.lit(as_of) if isinstance(as_of, _dt.date) else as_of
    return F.datediff(end, day)
