"""Where two sources of daily prices contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import pct


def reconcile_prices(vendor: DataFrame, file: DataFrame, limit: float = 2.0) -> DataFrame:
    """Dates that only one source has, and dates on which their returns differ by more than ``limit`` points.

    Both take ``ticker``, ``date`` and ``close``; rows without a close above 0 count as absent, and
    repeated rows once.  A ticker is compared over the dates that both sources span.  Returns are
    taken from the previous date that both have, so that a gap in one source raises one issue and
    not a false difference on the day after it.  Prices themselves are not compared: sources that
    adjust for other splits and dividends differ in level, but not in returns.

    The sources are put side by side by ticker and date behind one shuffle by ticker, which the
    series windows need anyway.
    """
    closes = {"vendor": vendor, "file": file}
    sides = [
        rows.where((F.col("close") > 0) & ~F.isnan("close")).select(
            "ticker", "date", *[(F.col("close") if own == name else F.lit(None)).cast("double").alias(f"{own}_close") for own in closes]
        )
        for name, rows in closes.items()
    ]
    dates = sides[0].union(sides[1]).repartition("ticker").groupBy("ticker", "date")
    dates = dates.agg(*[F.max(f"{name}_close").alias(f"{name}_close") for name in closes])

    ticker = Window.partitionBy("ticker")
    before = ticker.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    has = {name: F.when(F.col(f"{name}_close").isNotNull(), F.col("date")) for name in closes}
    both = F.col("vendor_close").isNotNull() & F.col("file_close").isNotNull()
    dates = dates.withColumn("last", F.last(F.when(both, F.struct("vendor_close", "file_close")), ignorenulls=True).over(before))
    # A ticker that one source lacks has a NULL bound here, which drops its rows.
    first = F.when(F.min(has["vendor"]).over(ticker).isNotNull() & F.min(has["file"]).over(ticker).isNotNull(), F.greatest(*[F.min(d).over(ticker) for d in has.values()]))
    dates = dates.withColumns({"first_shared": first, "last_shared": F.least(*[F.max(d).over(ticker) for d in has.values()])})
    dates = dates.where(F.col("date").between(F.col("first_shared"), F.col("last_shared")))

    returns = {f"{name}_return": F.when(both, pct(F.col(f"{name}_close"), F.col(f"last.{name}_close"))) for name in closes}
    apart = F.abs(F.col("vendor_return").try_cast("decimal(36,2)") - F.col("file_return").try_cast("decimal(36,2)"))
    issue = (
        F.when(F.col("vendor_close").isNull(), "missing_in_vendor")
        .when(F.col("file_close").isNull(), "missing_in_file")
        .when(apart > F.lit(limit).cast("decimal(36,2)"), "return_differs")
    )
    found = dates.withColumns(returns).withColumn("issue", issue).where("issue is not null")
    return found.select("ticker", "date", "issue", "vendor_close", "file_close", "vendor_return", "file_return")
