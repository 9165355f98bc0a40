"""Map coordinates for records that carry no location of their own.

A record is placed at its city's centroid plus an offset of at most
``JITTER_DEGREES`` per axis, so points of one city spread out on a map instead of
stacking.  The offset is a pure function of a stable record key and a seed: equal
keys always land on the same point, on any cluster and partitioning, and a
re-run after a lost executor reproduces it.  One MD5 per row feeds both axes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscope.config import JITTER_DEGREES, JITTER_SEED

_TWO_POW_32 = 4294967296.0


def _unit(hex_digest: Column, start: int) -> Column:
    """Eight hex digits of the digest as a uniform number in [0, 1)."""
    return F.conv(F.substring(hex_digest, start, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def jitter_offsets(
    key_text: Column, seed: int = JITTER_SEED, degrees: float = JITTER_DEGREES
) -> tuple[Column, Column]:
    """(latitude offset, longitude offset), each in [-degrees, degrees)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    lat = (_unit(digest, 1) * F.lit(2.0) - F.lit(1.0)) * F.lit(degrees)
    lon = (_unit(digest, 9) * F.lit(2.0) - F.lit(1.0)) * F.lit(degrees)
    return lat, lon
