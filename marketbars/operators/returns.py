"""Distributions of daily returns: by month and market segment, and in the worst cases.

Returns are whole cents.  Their sums are exact, so groups can be merged in any order, and they take few
distinct values, so a distribution is a short list of values with their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEVELS = {
    "ticker": ["ticker", "exchange", "sector"],
    "exchange_sector": ["exchange", "sector"],
    "exchange": ["exchange"],
    "sector": ["sector"],
    "market": [],
}


def _mean(total: Column, n: Column) -> Column:
    """An exact sum of cent values over their number, rounded half away from zero to six places."""
    return F.round(total.cast("decimal(24,2)") / n.cast("decimal(10,0)"), 6).cast("double")


def market_returns(metrics: DataFrame, symbols: DataFrame) -> DataFrame:
    """Number, mean, spread and extremes of the daily returns of each month, at five levels at once.

    Returns are summed up once for each ticker and month.  All levels, from each pair of exchange and sector to
    the whole market, merge these sums.  Tickers without exchange or sector form groups of their own.
    """
    value = F.col("daily_return_pct")
    cents = F.round(value * 100).cast("decimal(18,0)")
    per_ticker = metrics.where(value.isNotNull()).groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum(cents).alias("total"), F.sum(cents * cents).alias("squares"),
        F.min(value).alias("min_return"), F.max(value).alias("max_return"),
    )
    listed = per_ticker.join(symbols.select("ticker", "exchange", "sector"), "ticker", "left")
    columns = ["month", "ticker", "exchange", "sector"]
    groups = listed.groupingSets([[F.col(c) for c in ("month", *level)] for level in _LEVELS.values()], *columns)
    merged = groups.agg(
        # One bit for each of ticker, exchange and sector that the level leaves out.
        F.grouping_id(*columns).alias("left_out"),
        F.count(F.lit(1)).alias("tickers"), F.sum("returns").alias("returns"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.min("min_return").alias("min_return"), F.max("max_return").alias("max_return"),
    )
    bits = {name: sum(4 >> i for i, c in enumerate(columns[1:]) if c not in level) for name, level in _LEVELS.items()}
    names = F.create_map(*[F.lit(x) for name, bit in bits.items() for x in (bit, name)])
    n, total = F.col("returns"), F.col("total").cast("decimal(19,0)")
    spread = F.col("squares").cast("decimal(38,0)") * n - total * total  # exact, n * n times the variance
    deviation = F.when(n > 1, F.sqrt(spread.cast("double") / (n * (n - 1)).cast("double")) / 100)
    return merged.select(
        "month",
        F.element_at(names, F.col("left_out").cast("int")).alias("level"),
        "exchange",
        "sector",
        "ticker",
        "tickers",
        "returns",
        _mean(F.col("total") / 100, n).alias("mean_return"),
        F.round(deviation.cast("decimal(28,12)"), 6).cast("double").alias("stddev_return"),
        "min_return",
        "max_return",
    )


def value_at_risk(metrics: DataFrame) -> DataFrame:
    """Exact historical value at risk and expected shortfall of every ticker, and of all pooled (ticker NULL).

    ``var_95`` is the k-th smallest return for k = n / 20 rounded up, ``shortfall_95`` the mean of the
    k smallest; for 99 it is n / 100.  Equal returns are counted before any sorting, so even the pooled
    row sorts no more than the distinct values of the market.
    """
    counted = metrics.where("daily_return_pct is not null").groupBy("ticker", F.col("daily_return_pct").alias("value")).agg(F.count(F.lit(1)).alias("times"))
    pooled = counted.groupBy("value").agg(F.sum("times").alias("times")).withColumn("ticker", F.lit(None).cast("string"))
    series = Window.partitionBy("ticker")
    rows = counted.unionByName(pooled).withColumns(
        {
            "n": F.sum("times").over(series),
            "before": F.sum("times").over(series.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)) - F.col("times"),
        }
    )
    figures = []
    for name, one_of in (("95", 20), ("99", 100)):
        k = F.ceil(F.col("n") / one_of)
        taken = F.greatest(F.least("times", k - F.col("before")), F.lit(0))
        figures.append(F.max(F.when(taken > 0, F.col("value"))).alias(f"var_{name}"))
        figures.append(_mean(F.sum(F.col("value").cast("decimal(18,2)") * taken.cast("decimal(10,0)")), F.sum(taken)).alias(f"shortfall_{name}"))
    return rows.groupBy("ticker").agg(F.max("n").alias("n"), *figures, F.min("value").alias("worst_return"))
