"""Rounding and percentage-change expressions.

Metrics are stored rounded to cents.  A double such as 1.005 has no exact
binary form, and engines disagree on whether it rounds to 1.00 or 1.01, and
averages of cent values often land exactly on such a tie.  Rounding first to
eight decimals and then, in decimal arithmetic, half away from zero to two
gives one answer on every engine and for every summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EIGHT_PLACES = DecimalType(28, 8)


def r2(x: Column) -> Column:
    """Round half away from zero to two places, after rounding to eight.

    Finite values of 1e20 or more have no digits after the point and stay as
    they are; NaN and infinities become NULL.
    """
    size = F.abs(x)
    large = (size >= 1e20) & (size < float("inf"))
    return F.when(large, x.cast("double")).otherwise(F.round(x.try_cast(_EIGHT_PLACES), 2).cast("double"))


def pct(a: Column, b: Column) -> Column:
    """Percentage change from ``b`` to ``a``, rounded; NULL when ``b`` is 0 or NULL."""
    return r2(F.try_divide(a - b, b) * F.lit(100.0))
