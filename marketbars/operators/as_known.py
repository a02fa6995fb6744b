"""The metrics table as it stood at earlier times, from the fetches made by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars import schema as S
from marketbars.functions import normalize_ticker, pct, r2
from marketbars.operators.bars import latest_value, successful_attempts
from marketbars.sources.landed import conform_bars
from marketbars.sources.stored import store_table

_LONGEST_FRAME = 14


def _utc_month(at: Column) -> Column:
    """Months since the year 0 of a timestamp in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def closes_by_month(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """(ticker, date, known, until, close): the valid close of a bar in the months ``known`` to ``until``, ends included.

    Months are numbered.  Of all deliveries of a bar in one month only the last matters at its end, so
    they are reduced where they are read, by the same rule as current bars; a delivery holds until the
    month before the next one that brings the bar again, the last until the last month of any attempt.
    """
    attempts = successful_attempts(runs).select("run_id", "requested_at", _utc_month(F.col("requested_at")).alias("known"))
    last = attempts.agg(F.max("known")).first()[0]
    landed = conform_bars(bars).withColumn("ticker", normalize_ticker(F.col("ticker"))).join(attempts, "run_id")
    latest = latest_value(["requested_at", "run_id", "received_at"], list(S.VALUE_FIELDS))
    states = landed.groupBy("ticker", "date", "known").agg(latest["close"].alias("close"))
    following = F.lead("known").over(Window.partitionBy("ticker", "date").orderBy("known"))
    states = states.withColumn("until", F.coalesce(following - 1, F.lit(last)))
    return states.where("close > 0").select("ticker", "date", "known", "until", "close")


def latest_as_known(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Each ticker's latest metrics at the end of every month, from the attempts requested by then.

    Months run from that of the first successful attempt to that of the last, in UTC.  A month's latest
    row needs the first close of its series and the fourteen last ones; only these leave the tasks
    that hold the series' bars, not the whole table once for each month.
    """
    states, _ = store_table(closes_by_month(bars, runs), "closes_by_month")
    monthly = states.select("ticker", F.explode(F.sequence("known", "until")).alias("month"), "date", "close")
    key = ["ticker", "month"]
    first = monthly.groupBy(*key).agg(F.min_by("close", "date").alias("first_close"))

    newest = Window.partitionBy(*key).orderBy(F.desc("date"))
    recent = monthly.withColumn("back", F.row_number().over(newest)).where(F.col("back") <= _LONGEST_FRAME)
    recent = recent.withColumn("daily_return_pct", pct(F.col("close"), F.lead("close").over(newest)))
    newest_row = lambda name: F.max(F.when(F.col("back") == 1, F.col(name)))
    latest = recent.groupBy(*key).agg(
        newest_row("date").alias("date"),
        newest_row("close").alias("close_price"),
        newest_row("daily_return_pct").alias("daily_return_pct"),
        r2(F.avg("close")).alias("mov_avg_14d"),
        r2(F.stddev_samp(F.when(F.col("back") <= 7, F.col("daily_return_pct")))).alias("volatility_7d"),
    )
    year, month = F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int")
    return latest.join(first, key).select(
        F.last_day(F.make_date(year, month, F.lit(1))).alias("month_end"),
        *latest.drop("month").columns,
        pct(F.col("close_price"), F.col("first_close")).alias("cumulative_return"),
    )


def metrics_as_known(bars: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """``latest_as_known`` beside what ``metrics``, the table of today, holds for the same ticker and date."""
    now = {"close_price": "close_now", "daily_return_pct": "return_now", "cumulative_return": "cumulative_now"}
    today = metrics.select("ticker", "date", *[F.col(c).alias(name) for c, name in now.items()])
    then = latest_as_known(bars, runs)
    return then.join(today, ["ticker", "date"], "left").select(*then.columns, *now.values())
