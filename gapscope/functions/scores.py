"""Market-gap scores and labels.

``n`` is a cell's competitor count, ``avg`` its category's unrounded regional
average and ``pop`` the city population (0 when unknown).

* saturation index (MSI) = n / avg, 3 decimals
* opportunity score       = pop / (n + 1), 1 decimal
* density per 10k         = n / pop * 10000, 2 decimals; null when pop is 0
* status on the unrounded ratio: below 0.8 high opportunity, 0.8 to 1.2
  inclusive balanced, anything else (null included) saturated

Rounding multiplies by 10^d, rounds half away from zero and divides again, on the
double value.  That differs from rounding the decimal expansion (Spark's
``round(x, d)``): 201/200 becomes 1.0, not 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscope.config import (
    BALANCED,
    BALANCED_UP_TO,
    HIGH_OPPORTUNITY,
    HIGH_OPPORTUNITY_BELOW,
    LOWEST_RATING,
    OPPORTUNITY_RATINGS,
    SATURATED,
)


def rnd(x: Column, digits: int) -> Column:
    """Round ``x * 10^digits`` half away from zero, then divide by ``10^digits``."""
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def saturation_ratio(n: Column, avg: Column) -> Column:
    return F.try_divide(n.cast("double"), F.nullif(avg, F.lit(0.0)))


def msi_score(n: Column, avg: Column) -> Column:
    return rnd(saturation_ratio(n, avg), 3)


def opportunity_score(pop: Column, n: Column) -> Column:
    return rnd(pop.cast("double") / (n + F.lit(1)).cast("double"), 1)


def density_per_10k(n: Column, pop: Column) -> Column:
    return rnd(F.try_divide(n.cast("double"), F.nullif(pop, F.lit(0)).cast("double")) * F.lit(10000.0), 2)


def gap_status(ratio: Column) -> Column:
    return (
        F.when(ratio < F.lit(HIGH_OPPORTUNITY_BELOW), F.lit(HIGH_OPPORTUNITY))
        .when(ratio <= F.lit(BALANCED_UP_TO), F.lit(BALANCED))
        .otherwise(F.lit(SATURATED))
    )


def opportunity_rating(mean_score: Column) -> Column:
    expr = None
    for floor, label in OPPORTUNITY_RATINGS:
        cond = mean_score >= F.lit(floor)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_RATING))


def exact_mean(values: Column, digits: int) -> Column:
    """Mean of values already rounded to ``digits`` decimals, summed exactly.

    Each value is turned back into its integer number of 10^-digits units, the
    integers are summed (order-independent), and the sum is divided once.  Nulls
    are skipped; the result is null when nothing contributes.
    """
    scale = float(10**digits)
    units = F.round(values * F.lit(scale), 0).cast("long")
    return F.sum(units) / F.count(units) / F.lit(scale)
