"""Current bars and the daily metrics table, and each metric on its own.

Every job takes a Spark session and the folder holding the landed tables
(``bar_extracts``, ``fetch_runs``, ``symbols``, ``quotes_wide``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import adjustment
from marketbars.operators import metrics as M
from marketbars.operators.bars import current_bars as merge_current_bars
from marketbars.operators.reshape import filter_valid as keep_valid
from marketbars.operators.reshape import map_company as lookup_company
from marketbars.operators.reshape import rename_columns as stored_names
from marketbars.session import new_table_path
from marketbars.sources.landed import LandedTables
from marketbars.sources.stored import read_parquet

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "dividends", "stock_splits")


def write_current_bars(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Merge the landed extracts into current bars, store them at ``target``, read them back.

    Rows are sorted by ticker and date inside each file, so Parquet row-group
    statistics let later scans skip tickers and dates they do not need.  The
    stored table also cuts the lineage: every job built on it starts from
    the table, not from the landed extracts, and an executor lost later
    costs no re-merge.
    """
    t = LandedTables(spark, folder)
    merged = merge_current_bars(t.bar_extracts, t.fetch_runs)
    merged.sortWithinPartitions("ticker", "date").write.parquet(target)
    return read_parquet(spark, target)


def load_current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars stored as a fresh table in the shared folder."""
    return write_current_bars(spark, folder, new_table_path(spark, "current_bars"))


def current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One current bar per ticker and day, later successful attempts winning, as a stored table."""
    return load_current_bars(spark, folder)


def adjust_history(spark: SparkSession, folder: str) -> DataFrame:
    """The traded bars adjusted for all later splits and dividends."""
    return adjustment.adjust_history(LandedTables(spark, folder).traded_bars)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table over freshly stored current bars."""
    t = LandedTables(spark, folder)
    return M.enrich(load_current_bars(spark, folder), t.symbols)


def enrich_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The daily metrics table over the current bars, lag per ticker."""
    return enriched(spark, folder)


def enrich_bars_global_lag(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table with the lag taken across the whole table."""
    t = LandedTables(spark, folder)
    return M.enrich_global_lag(load_current_bars(spark, folder), t.symbols)


def valid_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars with a positive close, under their stored column names."""
    return keep_valid(stored_names(load_current_bars(spark, folder)))


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars whose close is a positive number."""
    return keep_valid(load_current_bars(spark, folder)).select(*BAR_COLUMNS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bar under its stored column names."""
    return stored_names(LandedTables(spark, folder).bar_extracts)


def daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """High minus low of each valid current bar, rounded to cents."""
    return M.daily_range(valid_bars(spark, folder)).select(
        "ticker", "date", "high_price", "low_price", "daily_range"
    )


def daily_range_pct(spark: SparkSession, folder: str) -> DataFrame:
    """The high-low range of each valid bar as a percentage of its low."""
    return M.daily_range_pct(valid_bars(spark, folder)).select(
        "ticker", "date", "high_price", "low_price", "daily_range_pct"
    )


def previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's close on its previous valid bar."""
    return M.previous_close(valid_bars(spark, folder)).select(
        "ticker", "date", "close_price", "previous_close"
    )


def previous_close_global(spark: SparkSession, folder: str) -> DataFrame:
    """The close of the previous row of the whole table in (date, company, ticker) order."""
    return enrich_bars_global_lag(spark, folder).select(
        "ticker", "date", "company", "close_price", "previous_close"
    )


def daily_return_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close percentage change of each ticker's valid bars."""
    return M.daily_return_pct(valid_bars(spark, folder)).select(
        "ticker", "date", "close_price", "previous_close", "daily_return_pct"
    )


def gap_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Opening gap: percentage change from the previous valid close to the open."""
    return M.gap_pct(valid_bars(spark, folder)).select(
        "ticker", "date", "open_price", "previous_close", "gap_pct"
    )


def moving_average(spark: SparkSession, folder: str, n: int = 14) -> DataFrame:
    """``n``-row moving average of each ticker's close, fourteen rows by default."""
    return M.moving_average(valid_bars(spark, folder), n).select(
        "ticker", "date", "close_price", f"mov_avg_{n}d"
    )


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row moving average of each ticker's close."""
    return M.moving_average(valid_bars(spark, folder), 7).select(
        "ticker", "date", "close_price", "mov_avg_7d"
    )


def volatility(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """``n``-row sample standard deviation of the rounded daily returns, seven rows by default."""
    return M.volatility(valid_bars(spark, folder), n).select(
        "ticker", "date", "daily_return_pct", f"volatility_{n}d"
    )


def average_volume(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """``n``-row average traded volume per ticker, seven rows by default."""
    return M.average_volume(valid_bars(spark, folder), n).select(
        "ticker", "date", "volume", f"avg_volume_{n}d"
    )


def volume_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The day's volume over the rounded seven-row average volume."""
    return M.volume_ratio(valid_bars(spark, folder), 7).select(
        "ticker", "date", "volume", "avg_volume_7d", "volume_ratio"
    )


def sector_avg_return(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all tickers' daily returns on each date, unrounded."""
    return M.sector_avg_return(valid_bars(spark, folder)).select(
        "ticker", "date", "daily_return_pct", "sector_avg_return"
    )


def relative_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily return minus that date's cross-sectional average."""
    return M.relative_performance(valid_bars(spark, folder)).select(
        "ticker", "date", "daily_return_pct", "sector_avg_return", "relative_performance"
    )


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage change of each close from the ticker's first valid close."""
    return M.cumulative_return(valid_bars(spark, folder)).select(
        "ticker", "date", "close_price", "cumulative_return"
    )


def sector_avg_return_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-sectional average return per date within each dictionary sector.

    Tickers without a dictionary row or sector share one NULL-sector group.
    """
    t = LandedTables(spark, folder)
    sectors = t.symbols.select(F.col("ticker").alias("_t"), "sector")
    bars = valid_bars(spark, folder)
    bars = bars.join(sectors, bars.ticker == F.col("_t"), "left").drop("_t")
    # A NULL key groups with the other NULLs in a window partition.
    out = M.relative_performance(bars, by=("date", "sector"))
    return out.select(
        "ticker", "date", "sector", "daily_return_pct", "sector_avg_return", "relative_performance"
    )


def map_company(spark: SparkSession, folder: str, unmapped: str = "ticker") -> DataFrame:
    """Company of every current bar from the dictionary, by exact ticker match."""
    t = LandedTables(spark, folder)
    return lookup_company(load_current_bars(spark, folder), t.symbols, unmapped).select(
        "ticker", "date", "company"
    )
