"""Renaming, filtering, unpivoting and dictionary lookups on bars."""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars import schema as S
from marketbars.functions import period_cutoff, validate_period

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Stored names of the raw bar columns that change name.
STORED_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "stock splits": "stock_splits",
}


def rename_columns(df: DataFrame) -> DataFrame:
    """Prices gain ``_price`` and ``stock splits`` loses its space; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in STORED_NAMES.items() if k in df.columns})


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping spaces, dots and order."""
    return df.toDF(*[c.lower() for c in df.columns])


def _close_column(df: DataFrame) -> str:
    return "close_price" if "close_price" in df.columns else "close"


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep bars whose close is a positive number; NULL, NaN, zero and negatives go.

    No other column is checked.  Runs before any window so that lags and
    rolling frames skip dropped bars.
    """
    close = F.col(_close_column(df))
    return df.where((close > 0) & ~F.isnan(close))


def unpivot_quotes(
    wide: DataFrame,
    watchlist: Iterable[tuple[str, str]] = S.WATCHLIST,
    fields: Iterable[str] = S.VALUE_FIELDS,
    keys: Iterable[str] = ("run_id", "date"),
) -> DataFrame:
    """Wide downloads to long bars: one row per input row and ticker.

    The ``<prefix>_<field>`` columns of each ticker become one struct; NaN
    counts as NULL; a ticker whose fields are all NULL on a row emits nothing,
    while a partly NULL group keeps its NULLs.  ``inline`` over a fixed-size
    array is a generator inside whole-stage code, with no shuffle.
    """
    fields = list(fields)
    keys = list(keys)

    def val(prefix, field):
        c = F.col(f"`{prefix}_{field}`")
        return F.nanvl(c, F.lit(None).cast("double")).alias(field)

    groups = F.array(
        *[
            F.struct(F.lit(ticker).alias("ticker"), *[val(prefix, f) for f in fields])
            for ticker, prefix in watchlist
        ]
    )
    long = wide.select(*keys, F.inline(groups))
    any_value = F.lit(False)
    for f in fields:
        any_value = any_value | F.col(f).isNotNull()
    return long.where(any_value).select(*keys, "ticker", *fields)


def map_company(
    df: DataFrame, symbols: DataFrame, unmapped: str = "ticker", ticker: str = "ticker"
) -> DataFrame:
    """Add ``company`` from the symbol dictionary by exact ticker match.

    Without a dictionary entry, or with a NULL company there, the company is
    the lower-cased ticker (``unmapped="ticker"``) or NULL (``unmapped="null"``),
    so unknown tickers never merge into one series.  The dictionary is joined
    without a hint: Spark broadcasts it while its size is under the broadcast
    threshold and falls back to a shuffle join beyond it.
    """
    if unmapped not in ("ticker", "null"):
        raise ValueError("unmapped must be 'ticker' or 'null'")
    names = symbols.select(F.col("ticker").alias("_sym_ticker"), F.col("company").alias("_sym_company"))
    joined = df.join(names, F.col(ticker) == F.col("_sym_ticker"), "left")
    fallback = F.lower(F.col(ticker)) if unmapped == "ticker" else F.lit(None).cast("string")
    return joined.withColumn("company", F.coalesce(F.col("_sym_company"), fallback)).drop(
        "_sym_ticker", "_sym_company"
    )


def latest_date(df: DataFrame, column: str = "date") -> dt.date | None:
    """The largest date of ``df``: one aggregate, one scalar back."""
    return df.agg(F.max(column)).first()[0]


def filter_period(
    df: DataFrame, period: str = "1y", as_of: dt.date | str | None = None, column: str = "date"
) -> DataFrame:
    """Keep bars of the trailing ``period`` ending at ``as_of``.

    ``as_of`` defaults to the latest date in ``df``, one value for all
    tickers, resolved once so the bounds are literals that reach the scan.
    ``Nd``, ``Nmo`` and ``Ny`` keep ``cutoff < date <= as_of``; ``ytd`` keeps
    January 1 of as_of's year onward; ``max`` keeps every date up to as_of.
    """
    validate_period(period)
    if as_of is None:
        as_of = latest_date(df, column)
        if as_of is None:
            return df
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    date = F.col(column)
    cond = date <= F.lit(as_of)
    if period != "max":
        cutoff = period_cutoff(F.lit(period), F.lit(as_of))
        cond = cond & (date > cutoff)
    return df.where(cond)


def with_created_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with the load time: ``at`` if given, else one instant taken now."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    micros = (at - _EPOCH) // dt.timedelta(microseconds=1)
    return df.withColumn("created_at", F.timestamp_micros(F.lit(micros)))
