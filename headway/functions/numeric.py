"""Exact rounding helpers.

Spark's ``round`` is half-up; reports round half to even. Delay percentiles of whole
seconds are multiples of 0.1, so blends are carried in integer tenths and rounded with
integer arithmetic, which makes ties exact instead of order-dependent floating sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_tenths(x: Column) -> Column:
    """A value known to be a multiple of 0.1, as a long count of tenths."""
    return F.rint(x * F.lit(10.0)).cast("long")


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Half-even rounding of a double to ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def div_round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, for longs with ``den > 0``; exact."""
    r = F.pmod(num, den)
    # num - r is an exact multiple of den, so the decimal quotient is exact.
    q = ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    twice = r * F.lit(2)
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("long")).otherwise(
        q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    )


def tenths_mean(sum_tenths: Column, weight: Column) -> Column:
    """Unrounded mean from a weighted sum of tenths: ``sum_tenths / weight / 10``."""
    return F.try_divide(sum_tenths.cast("double"), weight.cast("double")) / F.lit(10.0)


def tenths_mean_rounded(sum_tenths: Column, weight: Column) -> Column:
    """Weighted mean of tenths rounded half to even to one decimal."""
    return div_round_half_even(sum_tenths, weight).cast("double") / F.lit(10.0)
