"""Fixed values shared by the whole engine.

Everything a caller might want to change (lookups, thresholds, dates) is also an
argument of the function that uses it; these are the defaults.
"""

from __future__ import annotations

import datetime as _dt

# Characters with the Unicode White_Space property.  Text fields are stripped of
# these at both ends; Spark's plain trim() removes only the ASCII space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Category given to a code that matches no classification rule (null included).
DEFAULT_CATEGORY = "Other Local Services"

# Status used when a source has no status field at all.
MISSING_STATUS = "UNKNOWN"

# Records are placed at their city's centroid plus a per-record offset of at most
# this many degrees on each axis, derived from a hash of the record key and a seed.
JITTER_DEGREES = 0.004
JITTER_SEED = 42

# Market-gap status bands on the unrounded ratio n / regional average.
HIGH_OPPORTUNITY_BELOW = 0.8
BALANCED_UP_TO = 1.2
HIGH_OPPORTUNITY = "High Opportunity"
BALANCED = "Balanced Market"
SATURATED = "Highly Saturated"

# Dashboard opportunity rating: (minimum mean opportunity score, label), best first.
OPPORTUNITY_RATINGS = ((5000.0, "Excellent"), (1000.0, "Good"), (200.0, "Fair"))
LOWEST_RATING = "Saturated"

# Selection value meaning "no condition" for the ZIP and category filters.
ALL = "All"

# Fixed date used by tenure and recent-entrant figures unless a caller passes one.
DEFAULT_AS_OF = _dt.date(2027, 1, 1)

# Tenure divides whole days by this many days per year.
DAYS_PER_YEAR = 365.25

# Source-side extract cap of the original single-request download.
EXTRACT_ROW_CAP = 50_000

# Keyword lists that bind drifting source field names to staging roles.  A role
# takes the leftmost source column whose lower-cased, stripped name contains any
# of its words and none of its excluded words.
ROLE_WORDS = {
    "ubi": (("ubi", "license_number", "business_id"), ()),
    "business_name": (
        ("trade_name", "businessname", "business_legal_name", "business_name", "name"),
        ("naics",),
    ),
    "zip_code": (("zip",), ()),
    "naics_code": (
        ("primary_naics_code", "naicscode", "naics_code", "naics"),
        ("desc", "description"),
    ),
    "naics_description": (("naics_description", "naicsdescription", "naicsdesc"), ()),
    "open_date": (("license_start_date", "opendate", "open_date", "startdate"), ()),
    "status": (("license_status", "status"), ()),
}
# The city role needs a column named exactly this.
CITY_COLUMN = "city"
ROLES = (
    "ubi",
    "business_name",
    "city",
    "zip_code",
    "naics_code",
    "naics_description",
    "open_date",
    "status",
)
