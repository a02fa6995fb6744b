"""Momentum figures of a price series: exponential averages, MACD and the relative strength index.

Each of these is a recurrence: a value depends on the one before it.  Written as
``s = x + decay * previous s`` it unrolls to a sum of all earlier ``x``, each weighted by a power
of the decay.  ``decayed_sums`` adds these up in a few window passes, each of which reaches eight
times as far back as the one before, so a series needs neither a loop nor a Python function.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import r2
from marketbars.operators.metrics import SERIES, series_window

_FAN = 8  # sums of as many equally long spans are joined in one pass


def decayed_sums(df: DataFrame, decays: Mapping[str, float], series: Sequence[str] = SERIES) -> DataFrame:
    """Replace each named column ``x`` by ``s = x + decay * (s of the row before)``.

    The columns hold no NULL.  Passes go on until a weight is too small for a double, so no row
    is left out, however long the series.  All share the partitioning and order of the series.
    """
    w = series_window(series)
    span = 1  # rows that each sum covers so far
    while decays:
        wider = {}
        for name, decay in decays.items():
            total = F.col(name)
            for back in range(span, _FAN * span, span):
                if weight := decay**back:
                    total = total + F.lag(name, back, 0.0).over(w) * F.lit(weight)
            wider[name] = total
        df = df.withColumns(wider)
        span *= _FAN
        decays = {name: decay for name, decay in decays.items() if decay**span}
    return df


def _averaged(column: str, n: int, place: str):
    """Terms whose decayed sum is the exponential average over ``n``: it starts at the first value."""
    return F.when(F.col(place) == 1, F.col(column)).otherwise(F.col(column) * F.lit(2 / (n + 1)))


def momentum_indicators(metrics: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Exponential averages over 12 and 26 rows, MACD, its 9-row signal and the 14-row strength index.

    The strength index starts at the fifteenth row, from the plain means of the first fourteen
    rises and falls; it is NULL before, and while the price has never changed.  Values are rounded
    only at the end.  Rows added later change no earlier row.
    """
    w = series_window(series)
    change = F.col("close_price") - F.lag("close_price").over(w)
    rows = metrics.select(*series, "date", "close_price").withColumns({"place": F.row_number().over(w), "change": change})

    first = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = {}
    for name, size in (("gain", F.col("change")), ("loss", -F.col("change"))):
        move = F.when(size > 0, size).when(size <= 0, 0.0)  # NULL on the first row
        moves[name] = F.when(F.col("place") < 15, 0.0).when(F.col("place") == 15, F.avg(move).over(first)).otherwise(move / 14)
    rows = rows.withColumns({"fast": _averaged("close_price", 12, "place"), "slow": _averaged("close_price", 26, "place"), **moves})
    rows = decayed_sums(rows, {"fast": 11 / 13, "slow": 25 / 27, "gain": 13 / 14, "loss": 13 / 14}, series)

    rows = rows.withColumn("difference", F.col("fast") - F.col("slow")).withColumn("signal", _averaged("difference", 9, "place"))
    rows = decayed_sums(rows, {"signal": 8 / 10}, series)
    strength = F.try_divide(F.col("gain") * 100, F.col("gain") + F.col("loss"))
    return rows.select(
        *series,
        "date",
        "close_price",
        r2(F.col("fast")).alias("ema_12"),
        r2(F.col("slow")).alias("ema_26"),
        r2(F.col("difference")).alias("macd"),
        r2(F.col("signal")).alias("macd_signal"),
        r2(strength).alias("rsi_14"),
    )
