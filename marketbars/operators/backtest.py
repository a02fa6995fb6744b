"""Back-tests of trading rules over the daily metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import pct


def crossover_trades(metrics: DataFrame, fast: str = "mov_avg_7d", slow: str = "mov_avg_14d") -> DataFrame:
    """Every trade of the rule that holds a ticker while its ``fast`` average is above its ``slow`` one.

    Orders are filled at the close of the row after the signal changed, so that no trade uses a
    price that was unknown when it was decided.  A trade that the series ends in is valued at the
    last close and is open.  ``growth`` is what one unit put into the ticker's first trade has
    become after this one.  A NULL average gives no signal.

    All steps share the partitioning by ticker that the metrics table has already.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    rows = metrics.select("ticker", "date", "close_price", F.coalesce(F.col(fast) > F.col(slow), F.lit(False)).alias("on"))
    rows = rows.withColumns({"held": F.lag("on", 1, False).over(series), "held_before": F.lag("on", 2, False).over(series)})
    bought, sold = F.col("held") & ~F.col("held_before"), ~F.col("held") & F.col("held_before")
    rows = rows.withColumns({"trade": F.count_if(bought).over(series), "sold": sold}).where("held or held_before")

    bar = F.struct("date", "close_price")
    trades = rows.groupBy("ticker", "trade").agg(
        F.min(bar).alias("entry"), F.max(bar).alias("exit"), (F.count(F.lit(1)) - 1).alias("rows_held"), (~F.bool_or("sold")).alias("is_open")
    )
    entry, exit_ = F.col("entry.close_price"), F.col("exit.close_price")
    so_far = Window.partitionBy("ticker").orderBy("trade").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trades.select(
        "ticker",
        "trade",
        F.col("entry.date").alias("entry_date"),
        entry.alias("entry_close"),
        F.col("exit.date").alias("exit_date"),
        exit_.alias("exit_close"),
        "rows_held",
        pct(exit_, entry).alias("return_pct"),
        F.product(exit_ / entry).over(so_far).alias("growth"),
        "is_open",
    )
