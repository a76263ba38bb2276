"""Exact decimal arithmetic for rounded outputs.

Spark rounds a decimal average to a fixed scale before any later rounding, so
rounding that average again can land on the wrong side of a half.  These
helpers divide integers instead and round once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unscaled(col: Column | str, scale: int) -> Column:
    """Integer value of a decimal at ``scale`` (``1.250`` at scale 3 is 1250)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integral columns and ``den`` is positive; NULL in
    gives NULL out.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = (F.abs(n) * F.lit(2 * 10**scale) + d).cast("decimal(38,0)")
    two_d = (d * F.lit(2)).cast("decimal(38,0)")
    # q minus its remainder is a multiple of 2d, so this quotient is an exact
    # integer and no rounding happens before the cast.
    rounded = ((q - q % two_d) / two_d).cast("decimal(38,0)")
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def mean_rounded(col: str, in_scale: int, out_scale: int, precision: int) -> Column:
    """Aggregate: exact mean of a decimal column, rounded once to ``out_scale``."""
    total = F.sum(unscaled(col, in_scale))
    count = F.count(col)
    return F.when(count > 0, round_ratio(total, count * F.lit(10**in_scale), out_scale, precision))


def round_micros_to_minutes(delta_micros: Column) -> Column:
    """Whole minutes of a microsecond difference, half away from zero."""
    q = F.abs(delta_micros) * 2 + F.lit(60_000_000)
    m = ((q - q % F.lit(120_000_000)) / F.lit(120_000_000)).cast("long")
    return F.when(delta_micros < 0, -m).otherwise(m)
