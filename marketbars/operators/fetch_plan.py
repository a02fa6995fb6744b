"""Which trading days each listed ticker still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.joins import checked_broadcast
from marketbars.operators.reshape import filter_valid

_NEVER = "9999-12-31"


def fetch_plan(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """The longest spans of trading days without a valid bar, for every ticker of ``symbols``.

    Trading days are the dates on which any ticker has a valid bar (a close above 0).  A ticker is
    expected on those from ``listed_on`` up to the day before ``delisted_on``, if it has one.

    Trading days are numbered, so a span is a jump in the numbers of a ticker's bars: no row is
    made for each ticker and day.  The numbers come from a table with one row for each date that
    occurs, which is sorted in one task and sent to the others after its size is checked.
    """
    valid = filter_valid(bars).select("ticker", "date").distinct()
    end = F.coalesce("delisted_on", F.lit(_NEVER).cast("date")).alias("delisted_on")
    listed = symbols.select("ticker", "listed_on", end).where("listed_on is not null").distinct()

    traded = valid.select("date", F.lit(1).alias("traded")).distinct()
    bounds = listed.select(F.explode(F.array("listed_on", "delisted_on")).alias("date"))
    dates = traded.unionByName(bounds.distinct().withColumn("traded", F.lit(0))).groupBy("date").agg(F.max("traded").alias("traded"))
    # Trading days before each date; a trading day's own number is the same, counted from 0.
    earlier = F.coalesce(F.sum("traded").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dates = checked_broadcast(dates.withColumn("day", earlier))
    days = dates.where("traded = 1").select("day", "date")

    def numbered(df: DataFrame, date: str, day: str) -> DataFrame:
        return df.join(dates.select(F.col("date").alias(date), F.col("day").alias(day)), date, "left")

    listed = numbered(numbered(listed, "listed_on", "first"), "delisted_on", "end").select("ticker", "first", "end")

    # A bar closes the gap before it; the end of the expected days closes the last one.
    closing = numbered(valid, "date", "day").join(listed, "ticker").where("day >= first and day < end").select("ticker", "first", "day")
    closing = closing.unionByName(listed.where("first < end").select("ticker", "first", F.col("end").alias("day")))
    before = F.lag("day").over(Window.partitionBy("ticker").orderBy("day"))
    gaps = closing.select("ticker", F.coalesce(before + 1, "first").alias("from"), (F.col("day") - 1).alias("to")).where("from <= to")
    return (
        gaps.join(days.select(F.col("day").alias("from"), F.col("date").alias("first_date")), "from")
        .join(days.select(F.col("day").alias("to"), F.col("date").alias("last_date")), "to")
        .select("ticker", "first_date", "last_date", (F.col("to") - F.col("from") + 1).alias("missing_days"))
    )
