"""Calendar arithmetic on DATE columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-05 is a Monday; weekday counts are taken relative to it.
_MONDAY = "1970-01-05"


def _weekdays_before(d: Column) -> Column:
    """Monday-to-Friday dates in [1970-01-05, d), negative before it."""
    days = F.datediff(d, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(days / 7).cast("long")
    return weeks * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5)).cast("long")


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-to-Friday dates strictly between ``start`` and ``end``."""
    return (_weekdays_before(end) - _weekdays_before(F.date_add(start, 1))).cast("int")
