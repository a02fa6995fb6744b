"""Split- and dividend-adjusted history from bars at the prices traded on the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.schema import PRICE_FIELDS, VALUE_FIELDS


def _finite(name: str) -> Column:
    return F.when(F.abs(F.col(name)) < float("inf"), F.col(name))  # NaN sorts above infinity


def _product(of: Column | str, over) -> Column:
    return F.coalesce(F.product(of).over(over), F.lit(1.0))


def adjust_history(traded: DataFrame) -> DataFrame:
    """Every bar in the terms of its ticker's last one, with the factor applied to its prices.

    An event changes all earlier rows of its ticker.  A split of ``s`` new shares for an old one
    divides their prices and multiplies their volume by ``s``.  A dividend ``d`` multiplies their
    prices by ``1 - d / p``, where ``p`` is the last close above 0 before it, in the shares of the
    dividend's day; without such a close, or with ``d >= p``, it changes nothing.  NaN and
    infinite values count as NULL, repeated rows once.  Nothing is rounded.

    Events multiply up backwards in time, but ``p`` looks forward over the splits since the last
    close: two sorts of one series, behind a single shuffle by ticker.
    """
    ticker = Window.partitionBy("ticker")
    by_date = ticker.orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    later = ticker.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)

    rows = traded.select("ticker", "date", *[_finite(c).alias(c) for c in VALUE_FIELDS])
    rows = rows.withColumn("copy", F.lag("date").over(by_date).eqNullSafe(F.col("date"))).where("not copy")
    rows = rows.withColumn("split", F.when(F.col("stock_splits") > 0, F.col("stock_splits")))
    rows = rows.withColumn("shares", _product("split", so_far))  # of one share at the start of the series
    worth = F.when(F.col("close") > 0, F.col("close") * F.col("shares"))
    rows = rows.withColumn("reference", F.last(worth, ignorenulls=True).over(before) / F.col("shares"))

    dividend, reference = F.col("dividends"), F.col("reference")
    paid = F.when((dividend > 0) & (dividend < reference), 1 - dividend / reference).otherwise(1.0)
    rows = rows.withColumn("effect", paid / F.coalesce("split", F.lit(1.0)))
    rows = rows.withColumns({"price_factor": _product("effect", later), "later_shares": _product("split", later)})
    return rows.select(
        "ticker",
        "date",
        *[(F.col(c) * F.col("price_factor")).alias(c) for c in PRICE_FIELDS],
        (F.col("volume") * F.col("later_shares")).alias("volume"),
        "price_factor",
    )
