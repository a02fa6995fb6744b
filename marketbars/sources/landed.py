"""The tables a fetch job lands, read with declared schemas.

* ``fetch_runs``: one row per attempt of a fetch request.
* ``bar_extracts``: bars of long-layout attempts, one row per ticker and day.
* ``quotes_wide``: wide watchlist downloads, one row per day.
* ``symbols``: the ticker dictionary.
* ``traded_bars``: bars at the prices traded on the day, not adjusted.

Each table is one Parquet file or folder under a common base path.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import schema as S
from marketbars.functions import normalize_ticker

DEFAULT_WATCHLIST = tuple(t for t, _ in S.WATCHLIST)


def _read(spark: SparkSession, path: str, struct, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt).schema(struct)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def read_bar_extracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed bars of long-layout attempts."""
    return _read(spark, path, S.BAR_EXTRACTS, fmt)


def read_fetch_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per fetch attempt."""
    return _read(spark, path, S.FETCH_RUNS, fmt)


def read_symbols(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ticker dictionary."""
    return _read(spark, path, S.SYMBOLS, fmt)


def read_quotes_wide(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Wide watchlist downloads."""
    return _read(spark, path, S.QUOTES_WIDE, fmt)


@dataclass(frozen=True)
class LandedTables:
    """The landed tables below one base path (``<base>/<name>.parquet``)."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    @property
    def bar_extracts(self) -> DataFrame:
        return read_bar_extracts(self.spark, self.path("bar_extracts"))

    @property
    def fetch_runs(self) -> DataFrame:
        return read_fetch_runs(self.spark, self.path("fetch_runs"))

    @property
    def symbols(self) -> DataFrame:
        return read_symbols(self.spark, self.path("symbols"))

    @property
    def quotes_wide(self) -> DataFrame:
        return read_quotes_wide(self.spark, self.path("quotes_wide"))

    @property
    def traded_bars(self) -> DataFrame:
        return _read(self.spark, self.path("traded_bars"), S.TRADED_BARS)


def conform_bars(df: DataFrame) -> DataFrame:
    """Typed raw bars: every NaN value becomes NULL, everything else is kept.

    A split column delivered as ``stock splits`` is renamed ``stock_splits``.
    NaN compares greater than every number in Spark, so it must be gone
    before ``close > 0`` can reject it.
    """
    if "stock splits" in df.columns:
        df = df.withColumnRenamed("stock splits", "stock_splits")
    present = [c for c in S.VALUE_FIELDS if c in df.columns]
    return df.withColumns(
        {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in present}
    )


def scan_quotes(
    spark: SparkSession,
    path: str,
    tickers: Iterable[str] = DEFAULT_WATCHLIST,
    fmt: str = "parquet",
) -> DataFrame:
    """Landed bars of the requested tickers, of any attempt, repeats kept.

    Both the request and the stored ticker are compared trimmed and
    upper-cased, and the ticker comes back in that form.  Parquet keeps
    statistics of the stored spellings only, so a first pass over the ticker
    column finds how the requested tickers are spelt; the filter on these
    spellings is then pushed into the scan, which skips row groups without them.
    """
    wanted = sorted({t.strip().upper() for t in tickers})
    bars = read_bar_extracts(spark, path, fmt)
    ticker = normalize_ticker(F.col("ticker"))
    spellings = [r.ticker for r in bars.where(ticker.isin(wanted)).select("ticker").distinct().collect()]
    return bars.where(F.col("ticker").isin(spellings)).withColumn("ticker", ticker)
