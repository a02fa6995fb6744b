"""Column expressions shared by the operators."""

from marketbars.functions.calendar import weekdays_between
from marketbars.functions.periods import period_cutoff, validate_period
from marketbars.functions.rounding import pct, r2
from marketbars.functions.tickers import normalize_ticker

__all__ = [
    "normalize_ticker",
    "pct",
    "period_cutoff",
    "r2",
    "validate_period",
    "weekdays_between",
]
