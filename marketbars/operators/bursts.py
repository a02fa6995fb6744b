"""When bars landed: bursts of deliveries parted by quiet times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import normalize_ticker
from marketbars.operators.joins import checked_broadcast


def delivery_bursts(bars: DataFrame, gap: int = 30) -> DataFrame:
    """Bursts of landed rows: a row received ``gap`` minutes (1 or more) or later after the one before it starts a new one.

    Rows are first counted by clock minute, as no pause within a minute can part a burst.  One task then
    orders the minutes, whose number depends on the time covered, not on the rows.
    """
    if gap < 1:
        raise ValueError("gap must be at least one minute")
    rows = bars.select(F.date_trunc("minute", "received_at").alias("minute"), "received_at", "run_id", normalize_ticker(F.col("ticker")).alias("ticker"))
    minutes = rows.groupBy("minute").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy("minute")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause.isNull() | (pause >= gap * 60_000_000), F.col("first"))
    minutes = checked_broadcast(minutes.withColumn("starts", starts).withColumn("burst_start", F.last("starts", ignorenulls=True).over(in_order)))

    loads = minutes.groupBy("burst_start").agg(F.max("last").alias("burst_end"), F.sum("rows").alias("rows"), F.max("rows").alias("peak_rows"))
    distinct = rows.select("minute", "run_id", "ticker").join(minutes.select("minute", "burst_start"), "minute")
    distinct = distinct.groupBy("burst_start").agg(F.count_distinct("run_id").alias("attempts"), F.count_distinct("ticker").alias("tickers"))
    return loads.join(distinct, "burst_start").select("burst_start", "burst_end", "rows", "attempts", "tickers", "peak_rows")
