"""Ticker spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_ticker(c: Column) -> Column:
    """Vendors deliver tickers with stray case and spaces; compare them trimmed and upper-cased."""
    return F.upper(F.trim(c))
