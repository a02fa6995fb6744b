"""Loads: replaying fetches into stored tables, verifying them, and the
source-side steps a load is made of (scan, conform, reshape, period).

A *run* is one successful fetch attempt.  The daily job enriches each run's
extract on its own and appends it to the stored metrics table, so the same
ticker and day recur across runs.  Here all runs are enriched in one plan,
with the run id leading every series and cross-section key, and appended in
one write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import schema as S
from marketbars.functions import pct
from marketbars.operators import reshape as R
from marketbars.operators import summary as A
from marketbars.operators.bars import latest_value, run_extracts, successful_attempts
from marketbars.operators.metrics import enrich
from marketbars.plans.metrics_jobs import BAR_COLUMNS, enriched, load_current_bars
from marketbars.session import new_table_path
from marketbars.sources import jdbc
from marketbars.sources.landed import DEFAULT_WATCHLIST, LandedTables
from marketbars.sources.landed import conform_bars as conform
from marketbars.sources.landed import scan_quotes as scan
from marketbars.sources.stored import append_parquet, read_parquet

RUN_KEYS = dict(series=("run_id", "ticker"), cross_section=("run_id", "date"))
# Largest run, in landed rows, that is enriched by one task.
MAX_ROWS_PER_RUN = 1_000_000


def large_runs(bars: DataFrame, max_rows: int = MAX_ROWS_PER_RUN) -> list[int]:
    """Ids of the runs with more than ``max_rows`` landed rows: at most one for each ``max_rows`` rows."""
    return [r.run_id for r in bars.groupBy("run_id").count().where(F.col("count") > max_rows).collect()]


def enrich_runs(bars: DataFrame, symbols: DataFrame, large: Sequence[int] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Metrics of ``bars``, each run enriched alone; columns named by ``keep`` follow.

    A run's bars are brought together once, and all its series and dates are worked out where
    they lie.  Only the ``large`` runs are spread over tasks, by series and then by date.
    """
    is_large = F.col("run_id").isin(list(large))
    together = (bars.where(~is_large) if large else bars).repartition("run_id")
    rows = enrich(together, symbols, **RUN_KEYS, keep=keep)
    return rows.unionByName(enrich(bars.where(is_large), symbols, **RUN_KEYS, keep=keep)) if large else rows


def enriched_runs(tables: LandedTables, max_rows: int = MAX_ROWS_PER_RUN) -> DataFrame:
    """Metrics of every successful long run, each run's extract enriched alone."""
    large = large_runs(tables.bar_extracts, max_rows)
    extracts = run_extracts(tables.bar_extracts, tables.fetch_runs, "long", [] if large else ["run_id"])
    return enrich_runs(extracts, tables.symbols, large)


def enriched_wide_runs(tables: LandedTables) -> DataFrame:
    """Metrics of every successful wide watchlist run, each enriched alone."""
    wide = tables.quotes_wide.join(
        successful_attempts(tables.fetch_runs, "wide").select("run_id"), "run_id"
    )
    long = R.unpivot_quotes(wide)
    # Exact repeats of a download row collapse to one bar.
    bars = long.groupBy("run_id", "ticker", "date").agg(
        latest_value([], list(S.VALUE_FIELDS)).alias("w")
    )
    bars = bars.select("run_id", "ticker", "date", *[F.col(f"w.{c}").alias(c) for c in S.VALUE_FIELDS])
    return enrich(bars, tables.symbols, **RUN_KEYS)


def check_successful_extracts(tables: LandedTables) -> None:
    """Stop the load when a successful long attempt landed no rows at all."""
    counts = A.attempt_row_counts(tables.bar_extracts, tables.fetch_runs, "long")
    ok_runs = successful_attempts(tables.fetch_runs, "long").select("run_id")
    A.require_rows(counts.join(ok_runs, "run_id"))


def replay_long_runs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Append every successful long run's metrics to ``target``; return per-run summaries."""
    tables = LandedTables(spark, folder)
    check_successful_extracts(tables)
    append_parquet(enriched_runs(tables), target)
    return A.run_summary(read_parquet(spark, target), tables.fetch_runs)


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after replaying every successful long fetch into a new target."""
    target = new_table_path(spark, "metrics_by_run")
    replay_long_runs(spark, folder, target)
    return read_parquet(spark, target)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per successful long run: tickers as requested, rows loaded, first and last date."""
    tables = LandedTables(spark, folder)
    return A.run_summary(enriched_runs(tables), tables.fetch_runs)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows fetched and rows loadable per successful long attempt."""
    tables = LandedTables(spark, folder)
    return A.record_count(tables.bar_extracts, tables.fetch_runs)


def require_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed row count of every long attempt and whether it is non-empty."""
    tables = LandedTables(spark, folder)
    return A.attempt_row_counts(tables.bar_extracts, tables.fetch_runs, "long")


def load_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the long runs into an empty target, then describe what it stores."""
    target = new_table_path(spark, "metrics_by_run")
    replay_long_runs(spark, folder, target)
    return A.verify_load(read_parquet(spark, target))


def _stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    target = new_table_path(spark, "metrics")
    append_parquet(enriched(spark, folder), target)
    return read_parquet(spark, target)


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the metrics table into a new target and describe it."""
    return A.verify_load(_stored_metrics(spark, folder))


def approx_verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """``verify_load`` with a sketch estimate of the distinct companies."""
    return A.approx_verify_load(_stored_metrics(spark, folder))


def stored_table_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days that repeated full appends stored more than once."""
    stored = run_etl(spark, folder)
    return (
        stored.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("close_price").alias("distinct_closes"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .where(F.col("copies") > 1)
    )


def wide_download_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the wide watchlist downloads: unpivot, name, enrich per run, append."""
    tables = LandedTables(spark, folder)
    target = new_table_path(spark, "watchlist_metrics")
    append_parquet(enriched_wide_runs(tables), target)
    return read_parquet(spark, target)


def scan_quotes(spark: SparkSession, folder: str, tickers=DEFAULT_WATCHLIST) -> DataFrame:
    """Landed bars of the watchlist tickers, any attempt, repeats kept."""
    return scan(spark, LandedTables(spark, folder).path("bar_extracts"), tickers)


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bar in declared types with NaN made NULL."""
    return conform(LandedTables(spark, folder).bar_extracts)


def unpivot_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide download row as long bars, one per ticker with any value."""
    return R.unpivot_quotes(LandedTables(spark, folder).quotes_wide)


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The wide downloads with lower-cased column names."""
    return R.lowercase_columns(LandedTables(spark, folder).quotes_wide)


def filter_period(spark: SparkSession, folder: str, period: str = "1y", as_of=None) -> DataFrame:
    """Current bars of the trailing period ending at the latest date."""
    bars = load_current_bars(spark, folder).select(*BAR_COLUMNS)
    return R.filter_period(bars, period, as_of)


def period_returns(spark: SparkSession, folder: str, period: str = "1y", as_of=None) -> DataFrame:
    """Each ticker's return over the trailing period, first to last valid close."""
    tables = LandedTables(spark, folder)
    bars = R.filter_valid(filter_period(spark, folder, period, as_of))
    bars = R.map_company(bars, tables.symbols)
    per = bars.groupBy("ticker", "company").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
    )
    return per.withColumn("period_return", pct(F.col("last_close"), F.col("first_close")))


def with_created_at(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """The metrics table stamped with one load time: ``at``, or the time of the call."""
    return R.with_created_at(enriched(spark, folder), at)


def embedded_database() -> str:
    """A fresh in-memory Derby database inside the Spark JVM (local sessions only)."""
    return f"jdbc:derby:memory:marketbars_{uuid.uuid4().hex};create=true"


def write_jdbc(spark: SparkSession, folder: str, url: str | None = None, properties=None, ranges: int = 8) -> DataFrame:
    """Append the metrics table over JDBC to a new target and read the table back in ``ranges`` date ranges."""
    url = url or embedded_database()
    jdbc.write_jdbc(enriched(spark, folder), url, "daily_metrics", properties)
    return jdbc.read_in_ranges(spark, url, "daily_metrics", ranges=ranges, properties=properties)


def read_jdbc(
    spark: SparkSession, folder: str, url: str | None = None, properties=None, query: str | None = None, ranges: int = 8
) -> DataFrame:
    """Store the metrics table over JDBC, then read it back in parallel date ranges.

    With ``query``, which reads the table ``daily_metrics``, the database runs it and its result is returned.
    """
    url = url or embedded_database()
    written = write_jdbc(spark, folder, url, properties, ranges)
    return written if query is None else jdbc.read_jdbc(spark, url, None, query, properties)
