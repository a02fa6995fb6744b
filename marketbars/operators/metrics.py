"""Daily metrics over bar series.

A *series* is one ticker's valid bars in date order (one run's, when runs
are enriched separately); frames count rows, not days, and a short frame at
the start of a series still yields a value.  Every metric is a built-in
window or column expression, so the whole table is one plan with one hash
exchange on the series key.  A metric called on its own adds any column it
depends on.

Cross-sectional averages (all series on one date) are sums and counts,
computed as a partial aggregate and joined back rather than as a window over
each date, so no task ever holds a whole date of a large universe.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import pct, r2
from marketbars.operators.joins import checked_broadcast
from marketbars.operators.reshape import filter_valid, map_company, rename_columns
from marketbars.schema import METRIC_COLUMNS
from marketbars.sources.stored import store_table

SERIES = ("ticker",)
CROSS_SECTION = ("date",)
# Exact sums of cent-rounded returns; 38 digits hold any realistic total.
_CENTS = "decimal(38,2)"


def series_window(series: Sequence[str] = SERIES):
    """One series per key, in date order."""
    return Window.partitionBy(*series).orderBy("date")


def _trailing(n: int, series: Sequence[str]):
    return series_window(series).rowsBetween(-(n - 1), Window.currentRow)


def previous_close(df: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Close of the series' previous row; NULL on its first row."""
    return df.withColumn("previous_close", F.lag("close_price").over(series_window(series)))


def daily_return_pct(df: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Close-to-close percentage change, rounded to cents."""
    if "previous_close" not in df.columns:
        df = previous_close(df, series)
    return df.withColumn("daily_return_pct", pct(F.col("close_price"), F.col("previous_close")))


def daily_range(df: DataFrame) -> DataFrame:
    """High minus low, rounded; a high below the low stays negative."""
    return df.withColumn("daily_range", r2(F.col("high_price") - F.col("low_price")))


def daily_range_pct(df: DataFrame) -> DataFrame:
    """Unrounded range as a percentage of the low; NULL for a zero or NULL low."""
    return df.withColumn("daily_range_pct", pct(F.col("high_price"), F.col("low_price")))


def gap_pct(df: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Opening gap: percentage change from the previous close to the open."""
    if "previous_close" not in df.columns:
        df = previous_close(df, series)
    return df.withColumn("gap_pct", pct(F.col("open_price"), F.col("previous_close")))


def moving_average(
    df: DataFrame, n: int = 14, series: Sequence[str] = SERIES, name: str | None = None
) -> DataFrame:
    """Rounded mean close over the row and the ``n - 1`` rows before it."""
    name = name or f"mov_avg_{n}d"
    return df.withColumn(name, r2(F.avg("close_price").over(_trailing(n, series))))


def volatility(
    df: DataFrame, n: int = 7, series: Sequence[str] = SERIES, name: str | None = None
) -> DataFrame:
    """Rounded sample standard deviation of the rounded returns over ``n`` rows.

    Not annualised; NULL with fewer than two returns in the frame.
    """
    if "daily_return_pct" not in df.columns:
        df = daily_return_pct(df, series)
    name = name or f"volatility_{n}d"
    return df.withColumn(
        name, r2(F.stddev_samp("daily_return_pct").over(_trailing(n, series)))
    )


def average_volume(
    df: DataFrame, n: int = 7, series: Sequence[str] = SERIES, name: str | None = None
) -> DataFrame:
    """Rounded mean of the non-NULL volumes over ``n`` rows; zero volumes count."""
    name = name or f"avg_volume_{n}d"
    return df.withColumn(name, r2(F.avg("volume").over(_trailing(n, series))))


def volume_ratio(df: DataFrame, n: int = 7, series: Sequence[str] = SERIES) -> DataFrame:
    """Volume over the rounded average volume; NULL when that average is 0 or NULL."""
    avg_name = f"avg_volume_{n}d"
    if avg_name not in df.columns:
        df = average_volume(df, n, series)
    return df.withColumn("volume_ratio", r2(F.try_divide(F.col("volume"), F.col(avg_name))))


def cumulative_return(df: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Percentage change from the series' first close; 0 on that row."""
    first_close = F.first("close_price").over(series_window(series))
    return df.withColumn("cumulative_return", pct(F.col("close_price"), first_close))


def _mean_of_cents(total: Column, count: Column) -> Column:
    """Mean from an exact decimal sum; the same double on any engine and partitioning."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def sector_avg_return(
    df: DataFrame, by: Sequence[str] = CROSS_SECTION, series: Sequence[str] = SERIES
) -> DataFrame:
    """Equal-weight mean of the rounded daily returns of all rows sharing ``by``.

    The row's own return is included and the mean is not rounded.  Returns
    are cent values, so they are summed exactly as decimals and divided once.

    Grouped by date alone the averages form a calendar-sized table (one row
    per trading day, about 260 a year, whatever the number of tickers or
    rows); it is stored, its size checked, and broadcast back to the rows.
    For finer groups, whose count grows with the data, a window over the
    group is used instead.
    """
    if "daily_return_pct" not in df.columns:
        df = daily_return_pct(df, series)
    cents = F.col("daily_return_pct").cast(_CENTS)
    by = list(by)
    if by == ["date"]:
        per_date = df.groupBy(*by).agg(
            _mean_of_cents(F.sum(cents), F.count(cents)).alias("sector_avg_return")
        )
        return df.join(checked_broadcast(per_date), by, "left")
    w = Window.partitionBy(*by)
    return df.withColumn(
        "sector_avg_return", _mean_of_cents(F.sum(cents).over(w), F.count(cents).over(w))
    )


def relative_performance(
    df: DataFrame, by: Sequence[str] = CROSS_SECTION, series: Sequence[str] = SERIES
) -> DataFrame:
    """Return minus the unrounded cross-sectional average, rounded; NULL without a return."""
    if "sector_avg_return" not in df.columns:
        df = sector_avg_return(df, by, series)
    return df.withColumn(
        "relative_performance", r2(F.col("daily_return_pct") - F.col("sector_avg_return"))
    )


def series_metrics(df: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """All per-series metrics of renamed, valid bars, in two window passes.

    The first pass (lag, moving averages, first close) and the second
    (volatility of the returns the first made possible) share one partitioning
    and ordering, so the plan has a single exchange and a single sort.  A
    ``previous_close`` already present (such as the whole-table lag) is kept
    and the returns, gaps and volatility follow from it.
    """
    w = series_window(series)
    first_pass = {
        "mov_avg_14d": r2(F.avg("close_price").over(_trailing(14, series))),
        "avg_volume_7d": r2(F.avg("volume").over(_trailing(7, series))),
        "_first_close": F.first("close_price").over(w),
    }
    if "previous_close" not in df.columns:
        first_pass = {"previous_close": F.lag("close_price").over(w), **first_pass}
    first = df.withColumns(first_pass)
    derived = first.withColumns(
        {
            "daily_return_pct": pct(F.col("close_price"), F.col("previous_close")),
            "daily_range": r2(F.col("high_price") - F.col("low_price")),
            "daily_range_pct": pct(F.col("high_price"), F.col("low_price")),
            "gap_pct": pct(F.col("open_price"), F.col("previous_close")),
            "volume_ratio": r2(F.try_divide(F.col("volume"), F.col("avg_volume_7d"))),
            "cumulative_return": pct(F.col("close_price"), F.col("_first_close")),
        }
    ).drop("_first_close")
    return derived.withColumn(
        "volatility_7d", r2(F.stddev_samp("daily_return_pct").over(_trailing(7, series)))
    )


def prepare_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Stored column names, valid closes only, and the company of each ticker."""
    renamed = rename_columns(bars)
    for c in ("dividends", "stock_splits"):
        if c not in renamed.columns:
            renamed = renamed.withColumn(c, F.lit(None).cast("double"))
    return map_company(filter_valid(renamed), symbols)


def enrich(
    bars: DataFrame,
    symbols: DataFrame,
    series: Sequence[str] = SERIES,
    cross_section: Sequence[str] = CROSS_SECTION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The metrics table of a set of bars (one per series key and date).

    ``bars`` carries ticker, date, open, high, low, close, volume and
    optionally dividends and stock_splits.  Returns the extra series keys
    (such as ``run_id``) first, then the stored metric columns, then the columns
    of ``bars`` named by ``keep``.
    """
    metrics = series_metrics(prepare_bars(bars, symbols), series)
    metrics = relative_performance(sector_avg_return(metrics, cross_section, series), cross_section)
    extra = [k for k in series if k not in METRIC_COLUMNS]
    return metrics.select(*extra, *METRIC_COLUMNS, *keep)


GLOBAL_ORDER = ("date", "company", "ticker")
# Largest date, in rows, that the per-date lag lets one task hold.
MAX_ROWS_PER_DATE = 1_000_000


def _lag_within_dates(prepared: DataFrame) -> DataFrame:
    """Lag inside each date; each date's first row takes the previous date's last close."""
    within = Window.partitionBy("date").orderBy("company", "ticker")
    lagged = prepared.withColumn("_prev", F.lag("close_price").over(within))
    last_per_date = prepared.groupBy("date").agg(
        F.max_by("close_price", F.struct("company", "ticker")).alias("_last")
    )
    # One row per trading day: the only globally ordered step, calendar-sized.
    carried = last_per_date.select("date", F.lag("_last").over(Window.orderBy("date")).alias("_carry"))
    return (
        lagged.join(checked_broadcast(carried), "date", "left")
        .withColumn("previous_close", F.coalesce("_prev", "_carry"))
        .drop("_prev", "_carry")
    )


def _lag_within_ranges(prepared: DataFrame, ranges: int) -> DataFrame:
    """Lag inside equally filled key ranges; each range's first row takes the previous range's last close."""
    order = [F.col(c) for c in GLOBAL_ORDER]
    keyed = prepared.select(*GLOBAL_ORDER, "close_price")
    ranged = keyed.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    # Storing the keyed rows fixes each row's range number.
    stored, _ = store_table(ranged, "global_order")
    local = stored.withColumn(
        "_prev", F.lag("close_price").over(Window.partitionBy("_range").orderBy(*order))
    )
    last = stored.groupBy("_range").agg(F.max_by("close_price", F.struct(*order)).alias("_last"))
    # At most `ranges` rows: the only globally ordered step.
    carried = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carry"))
    lag = local.join(F.broadcast(carried), "_range").select(
        "ticker", "date", F.coalesce("_prev", "_carry").alias("previous_close")
    )
    return prepared.join(lag, ["ticker", "date"])


def with_previous_close_global(
    prepared: DataFrame, ranges: int | None = None, max_rows_per_date: int = MAX_ROWS_PER_DATE
) -> DataFrame:
    """``prepared`` with ``previous_close`` taken over the whole table.

    All rows are put in one order (date, company, ticker) and each takes the
    close of the row before it; only the very first row has none.  One
    aggregate first finds the largest date.  While every date fits one task
    (``max_rows_per_date``), rows lag within their date and each date's
    first row takes the previous date's last close: a single shuffle.  A
    larger date (a load of only a few days over a large universe) switches
    to range partitioning: the keys are cut into ``ranges`` contiguous,
    equally filled ranges, rows lag within their range, and each range's
    first row takes the previous range's last close, so no task holds a
    whole date.
    """
    largest = prepared.groupBy("date").count().agg(F.max("count")).first()[0] or 0
    if largest <= max_rows_per_date:
        return _lag_within_dates(prepared)
    spark = prepared.sparkSession
    return _lag_within_ranges(prepared, ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))


def previous_close_global(prepared: DataFrame, ranges: int | None = None, max_rows_per_date: int = MAX_ROWS_PER_DATE) -> DataFrame:
    """(ticker, date, previous_close) with the lag taken over the whole table."""
    return with_previous_close_global(prepared, ranges, max_rows_per_date).select(
        "ticker", "date", "previous_close"
    )


def enrich_global_lag(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """The metrics table with the lag taken over the whole table.

    The lag, and so the returns, gaps, volatility and cross-sectional
    figures built on it, follow ``with_previous_close_global``; every other
    metric is per ticker as in ``enrich``.  Volatility still covers the
    ticker's own last seven rows.
    """
    with_prev = with_previous_close_global(prepare_bars(bars, symbols))
    metrics = relative_performance(sector_avg_return(series_metrics(with_prev)))
    return metrics.select(*METRIC_COLUMNS)


def enrich_bars(bars: DataFrame, symbols: DataFrame, lag_scope: str = "company") -> DataFrame:
    """The metrics table with the previous close taken per ticker (``"company"``)
    or across the whole table in (date, company, ticker) order (``"global"``)."""
    if lag_scope == "company":
        return enrich(bars, symbols)
    if lag_scope == "global":
        return enrich_global_lag(bars, symbols)
    raise ValueError("lag_scope must be 'company' or 'global'")
