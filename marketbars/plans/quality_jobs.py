"""Data-quality reports over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import quality as Q
from marketbars.operators import history
from marketbars.operators.bars import run_extracts
from marketbars.operators.fetch_plan import fetch_plan as missing_spans
from marketbars.operators.reconcile import reconcile_prices
from marketbars.plans.metrics_jobs import adjust_history, load_current_bars
from marketbars.session import new_table_path
from marketbars.sources.landed import LandedTables
from marketbars.sources.stored import append_parquet, read_parquet


def fetch_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per long attempt: tickers requested against tickers delivered."""
    t = LandedTables(spark, folder)
    return Q.fetch_run_audit(t.bar_extracts, t.fetch_runs, t.symbols)


def logical_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each scheduled run across its retries."""
    return Q.logical_run_outcomes(LandedTables(spark, folder).fetch_runs)


def failed_attempt_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts that left rows behind."""
    t = LandedTables(spark, folder)
    return Q.failed_attempt_residue(t.bar_extracts, t.quotes_wide, t.fetch_runs)


def duplicate_rows_in_run(spark: SparkSession, folder: str) -> DataFrame:
    """Keys landed more than once inside one extract."""
    return Q.duplicate_rows_in_run(LandedTables(spark, folder).bar_extracts)


def restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days whose close changed between successful deliveries."""
    t = LandedTables(spark, folder)
    return Q.restatement_report(t.bar_extracts, t.fetch_runs, load_current_bars(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows and rows outside their request's look-back period."""
    t = LandedTables(spark, folder)
    return Q.late_arrivals(run_extracts(t.bar_extracts, t.fetch_runs, "long"), t.fetch_runs)


def invalid_bars_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined current bars to their own tables; return the quarantine."""
    clean, quarantined = Q.split_quarantine(load_current_bars(spark, folder))
    clean_path = new_table_path(spark, "clean_bars")
    quarantine_path = new_table_path(spark, "quarantined_bars")
    append_parquet(clean, clean_path)
    append_parquet(quarantined, quarantine_path)
    return read_parquet(spark, quarantine_path)


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker quality figures over successful deliveries."""
    t = LandedTables(spark, folder)
    return Q.data_quality_summary(t.bar_extracts, t.fetch_runs)


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers requested or delivered that the dictionary lacks."""
    t = LandedTables(spark, folder)
    return Q.unknown_tickers(t.bar_extracts, t.fetch_runs, t.symbols)


def calendar_gaps(spark: SparkSession, folder: str, min_missing: int = 3) -> DataFrame:
    """Runs of more than ``min_missing`` missing weekdays in each ticker's current bars."""
    return Q.calendar_gaps(load_current_bars(spark, folder), min_missing)


def approx_top_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers that dominate the landed extracts."""
    return Q.top_tickers(LandedTables(spark, folder).bar_extracts)


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every restated version of each bar with the time it was valid."""
    t = LandedTables(spark, folder)
    return history.bar_versions(t.bar_extracts, t.fetch_runs)


def split_adjustment_check(spark: SparkSession, folder: str, tolerance: float = 0.2) -> DataFrame:
    """Traded bars whose price jump does not match the recorded split ratio."""
    return history.split_adjustment_check(LandedTables(spark, folder).traded_bars, tolerance)


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of trading days that each listed ticker still lacks."""
    return missing_spans(load_current_bars(spark, folder), LandedTables(spark, folder).symbols)


def reconcile_price_sources(spark: SparkSession, folder: str, limit: float = 2.0) -> DataFrame:
    """Days that only the vendor's bars or only the traded-price file has, and days on which their returns disagree."""
    return reconcile_prices(load_current_bars(spark, folder), adjust_history(spark, folder), limit)
