"""Look-back periods such as ``5d``, ``3mo``, ``1y``, ``ytd`` and ``max``.

A period names the trailing window of bars a fetch asks for.  Its cutoff is
exclusive: bars with ``cutoff < date <= as_of`` belong to the period.  Months
and years are calendar units; a day of month that does not exist in the target
month becomes that month's last day.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^([1-9][0-9]*)(d|mo|y)$"


def validate_period(period: str) -> str:
    """Return ``period`` if it is a known look-back string, else raise ValueError."""
    if not isinstance(period, str) or not (
        period in ("ytd", "max") or re.match(PERIOD_PATTERN, period)
    ):
        raise ValueError(f"unknown look-back period: {period!r}")
    return period


def period_cutoff(period: Column, as_of: Column) -> Column:
    """Exclusive lower bound of the period ending at ``as_of``; NULL for ``max``.

    ``period`` may be a column (one period per row) or a literal.  Strings
    that are not periods give NULL as well; callers validate literals first.
    """
    n = F.regexp_extract(period, PERIOD_PATTERN, 1)
    unit = F.regexp_extract(period, PERIOD_PATTERN, 2)
    count = F.when(n != "", n.cast("int"))
    return (
        F.when(unit == "d", F.date_sub(as_of, count))
        .when(unit == "mo", F.add_months(as_of, -count))
        .when(unit == "y", F.add_months(as_of, -count * 12))
        .when(period == "ytd", F.date_sub(F.trunc(as_of, "year"), 1))
    )
