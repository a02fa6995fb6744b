"""From landed extracts to one bar per ticker and day.

Picking a winner among copies of a bar is a lexicographic maximum over
(attempt order, arrival, values).  A maximum is associative, commutative and
idempotent, so Spark computes it as a partial aggregate on the map side before
the shuffle: a hot ticker or a day delivered by hundreds of attempts is
reduced inside each input task, and re-applying or re-ordering attempts can
never change the result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars import schema as S
from marketbars.functions import normalize_ticker
from marketbars.sources.landed import conform_bars


def successful_attempts(runs: DataFrame, layout: str | None = None) -> DataFrame:
    """Attempts with status ``success``, optionally of one layout."""
    cond = F.col("status") == "success"
    if layout is not None:
        cond = cond & (F.col("layout") == layout)
    return runs.where(cond)


def latest_value(order: list[str], values: list[str]) -> Column:
    """Struct of ``order + values`` from the row that sorts last by ``order``.

    Ties on ``order`` fall to the values themselves, so the choice never
    depends on row order or partitioning.
    """
    return F.max(F.struct(*[F.col(c) for c in order + values]))


def current_bars(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """One current bar per (ticker, date) from all successful attempts.

    Rows of failed or unknown attempts are ignored.  The row of the attempt
    requested last wins (ties by larger run_id); inside that attempt the row
    received last wins.  Tickers are trimmed and upper-cased, NaN becomes
    NULL, and every other value (zero, negative or NULL closes included) is
    kept as delivered.
    """
    attempts = successful_attempts(runs).select("run_id", "requested_at")
    landed = conform_bars(bars).withColumn("ticker", normalize_ticker(F.col("ticker")))
    order = ["requested_at", "run_id", "received_at"]
    best = (
        landed.join(attempts, "run_id")
        .groupBy("ticker", "date")
        .agg(latest_value(order, list(S.VALUE_FIELDS)).alias("w"))
    )
    return best.select(
        "ticker",
        "date",
        *[F.col(f"w.{c}").alias(c) for c in S.VALUE_FIELDS],
        F.col("w.run_id").alias("run_id"),
        F.col("w.received_at").alias("received_at"),
    )


def run_extracts(
    bars: DataFrame, runs: DataFrame, layout: str | None = "long", placed_by: Sequence[str] = ()
) -> DataFrame:
    """Each successful attempt's own extract, one bar per (run_id, ticker, date).

    Exact repeats count once; two rows for the same ticker and day (after
    trimming and upper-casing) resolve to the one received last.  With
    ``placed_by``, some of the keys run_id, ticker and date, the landed rows are
    first brought together by these; later groups and windows whose keys
    include them need no further shuffle.
    """
    attempts = successful_attempts(runs, layout).select("run_id")
    landed = conform_bars(bars).withColumn("ticker", normalize_ticker(F.col("ticker")))
    landed = landed.join(attempts, "run_id")
    if placed_by:
        landed = landed.repartition(*placed_by)
    best = (
        landed.groupBy("run_id", "ticker", "date")
        .agg(latest_value(["received_at"], list(S.VALUE_FIELDS)).alias("w"))
    )
    return best.select(
        "run_id",
        "ticker",
        "date",
        *[F.col(f"w.{c}").alias(c) for c in S.VALUE_FIELDS],
        F.col("w.received_at").alias("received_at"),
    )
