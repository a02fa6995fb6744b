"""Reports over the daily metrics table and the current bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions import pct
from marketbars.operators import as_known, backtest, bursts, correlation, history, momentum, returns
from marketbars.operators.metrics import moving_average
from marketbars.operators.ranking import rank_descending, top_and_bottom_k
from marketbars.plans.metrics_jobs import enriched, load_current_bars
from marketbars.sources.landed import LandedTables


def company_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: rows held, date span, first and last close, latest cumulative return."""
    m = enriched(spark, folder)
    return m.groupBy("ticker").agg(
        F.max_by("company", "date").alias("company"),
        F.count(F.lit(1)).alias("records"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.min_by("close_price", "date").alias("first_close"),
        F.max_by("close_price", "date").alias("last_close"),
        F.max_by("cumulative_return", "date").alias("cumulative_return"),
    )


def latest_rows(metrics: DataFrame) -> DataFrame:
    """Each ticker's row with its largest date.

    The metrics table is already partitioned by ticker, so this window
    needs no further shuffle.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return metrics.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_metrics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent metrics row of every ticker."""
    return latest_rows(enriched(spark, folder))


def top_movers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per date, the k largest gainers and losers by daily return (ties by ticker)."""
    m = enriched(spark, folder).where(F.col("daily_return_pct").isNotNull())
    m = m.select("date", "ticker", "company", "daily_return_pct")
    ranked = top_and_bottom_k(m, ["date"], "daily_return_pct", "ticker", k)
    side = F.when(F.col("side") == "top", "gainer").otherwise("loser")
    return ranked.select(
        "date", side.alias("side"), F.col("rank").cast("int").alias("rank"), "ticker", "company", "daily_return_pct"
    )


def volume_spikes(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    """Days a ticker traded at least ``threshold`` times its seven-row average volume."""
    m = enriched(spark, folder)
    return m.where(F.col("volume_ratio") >= threshold).select(
        "ticker", "date", "company", "volume", "avg_volume_7d", "volume_ratio"
    )


def extreme_gaps(spark: SparkSession, folder: str, limit: float = 5.0) -> DataFrame:
    """Days whose open gapped at least ``limit`` percent from the previous close."""
    m = enriched(spark, folder)
    return m.where(F.abs(F.col("gap_pct")) >= limit).select(
        "ticker", "date", "company", "previous_close", "open_price", "gap_pct"
    )


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers ranked by their latest seven-row volatility, highest first; ties share a rank."""
    snap = latest_rows(enriched(spark, folder)).select("ticker", "company", "date", "volatility_7d")
    return rank_descending(snap, "volatility_7d").select(
        "ticker", "company", "date", "volatility_7d", "rank"
    )


def market_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per date: tickers, tickers with a return, mean, lowest and highest return."""
    m = enriched(spark, folder)
    ret = F.col("daily_return_pct")
    cents = ret.cast("decimal(38,2)")
    return m.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(ret).alias("with_return"),
        F.when(F.count(ret) > 0, F.sum(cents).cast("double") / F.count(ret).cast("double")).alias(
            "sector_avg_return"
        ),
        F.min(ret).alias("min_return"),
        F.max(ret).alias("max_return"),
    )


def corporate_action_events(spark: SparkSession, folder: str) -> DataFrame:
    """Dividends and splits carried in the current bars."""
    bars = load_current_bars(spark, folder)
    split = F.col("stock_splits")
    return bars.where((F.col("dividends") > 0) | (split.isNotNull() & (split != 0))).select(
        "ticker", "date", "dividends", "stock_splits"
    )


def approx_return_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns.

    ``percentile_approx`` keeps a bounded summary per ticker and merges
    summaries across tasks; its rank error is at most n / accuracy.
    """
    m = enriched(spark, folder).where(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx("daily_return_pct", [0.05, 0.5, 0.95], accuracy)
    return (
        m.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ticker", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def drawdowns(metrics: DataFrame) -> DataFrame:
    """Deepest fall of each ticker's close below its running peak.

    The running peak is a window over the ticker's own series; the trough
    is the row with the lowest drawdown (earliest on ties) and the peak date
    the first day the peak close was reached before it.
    """
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    series = metrics.select("ticker", "company", "date", "close_price").withColumn(
        "peak_close", F.max("close_price").over(w)
    )
    series = series.withColumn("drawdown_pct", pct(F.col("close_price"), F.col("peak_close")))
    trough = series.groupBy("ticker").agg(
        F.min(F.struct("drawdown_pct", "date", "peak_close", "close_price", "company")).alias("t")
    ).select(
        "ticker",
        F.col("t.company").alias("company"),
        F.col("t.date").alias("trough_date"),
        F.col("t.peak_close").alias("peak_close"),
        F.col("t.close_price").alias("trough_close"),
        F.col("t.drawdown_pct").alias("max_drawdown_pct"),
    )
    peak_dates = (
        series.join(trough.select("ticker", "trough_date", F.col("peak_close").alias("_peak")), "ticker")
        .where((F.col("date") <= F.col("trough_date")) & (F.col("close_price") == F.col("_peak")))
        .groupBy("ticker")
        .agg(F.min("date").alias("peak_date"))
    )
    return trough.join(peak_dates, "ticker").select(
        "ticker", "company", "peak_date", "trough_date", "peak_close", "trough_close", "max_drawdown_pct"
    )


def drawdown_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: the deepest peak-to-trough fall of the close and the dates it spans."""
    return drawdowns(enriched(spark, folder))


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and calendar month: first and last valid close and the return between them."""
    m = enriched(spark, folder)
    per = m.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.max_by("company", "date").alias("company"),
        F.count(F.lit(1)).alias("trading_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close_price", "date").alias("first_close"),
        F.max_by("close_price", "date").alias("last_close"),
    )
    return per.withColumn("month_return", pct(F.col("last_close"), F.col("first_close"))).select(
        "ticker", "company", "month", "trading_days", "first_date", "last_date", "first_close",
        "last_close", "month_return",
    )


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each ticker's daily return follows the average return of all tickers."""
    return history.market_beta(enriched(spark, folder))


def momentum_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential averages, MACD with its signal and the relative strength index of every close."""
    return momentum.momentum_indicators(enriched(spark, folder))


def metrics_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's latest metrics as they stood at every month's end, beside what is known now."""
    t = LandedTables(spark, folder)
    return as_known.metrics_as_known(t.bar_extracts, t.fetch_runs, enriched(spark, folder))


def market_return_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's daily returns of every ticker, sector and exchange and of the whole market."""
    return returns.market_returns(enriched(spark, folder), LandedTables(spark, folder).symbols)


def value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """What each ticker, and all pooled, lost on their worst days."""
    return returns.value_at_risk(enriched(spark, folder))


def delivery_bursts(spark: SparkSession, folder: str, gap: int = 30) -> DataFrame:
    """Bursts in which bars landed, with their peak load; ``gap`` quiet minutes part them."""
    return bursts.delivery_bursts(LandedTables(spark, folder).bar_extracts, gap)


def correlated_tickers(spark: SparkSession, folder: str, k: int = 10, min_days: int = 60) -> DataFrame:
    """The ``k`` tickers whose daily returns move most closely with each ticker's own."""
    return correlation.correlated_tickers(enriched(spark, folder), k, min_days)


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of the rule that holds a ticker while its seven-row average close is above its fourteen-row one."""
    return backtest.crossover_trades(moving_average(enriched(spark, folder), 7))
