"""The tickers whose daily returns move most closely together.

Every ticker is compared with every other, but no table of all pairs is written.  Tickers are dealt into
groups.  Each task gets the returns of two groups as matrices of tickers by dates; a few matrix products
give the sums of all pairs between them, of which it passes on only the best few of each ticker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAIRS = "ticker string, peer string, days long, correlation double"


def _matrices(table: pa.Table, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns in cents by ticker and date, 0 where there is none, and where there is one."""
    cents = np.zeros((table.num_rows, len(days)))
    present = np.zeros_like(cents)
    for row, (own, values) in enumerate(zip(table["days"], table["cents"], strict=True)):
        at = np.searchsorted(days, own.values.to_numpy())
        cents[row, at], present[row, at] = values.values.to_numpy(), 1
    return cents, present


def _correlations(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every ticker of ``left`` with every one of ``right``; NaN without variation.

    All sums are whole numbers of cents, exact in a double up to 2**53.
    """
    days = np.unique(np.concatenate([t["days"].combine_chunks().values.to_numpy() for t in (left, right)]))
    (x, in_x), (y, in_y) = _matrices(left, days), _matrices(right, days)
    n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    spread_x, spread_y = n * (x * x @ in_y.T) - sum_x**2, n * (in_x @ (y * y).T) - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        both = (n * (x @ y.T) - sum_x * sum_y) / (np.sqrt(spread_x) * np.sqrt(spread_y))
    return n.astype(np.int64), np.where((spread_x > 0) & (spread_y > 0), both, np.nan)


def _best(names: list[str], peers: list[str], days: np.ndarray, values: np.ndarray, k: int, min_days: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best peers of each name: highest rounded correlation first, ties by the peer's bytes."""
    order = np.argsort(np.argsort(np.array([p.encode() for p in peers], object)))
    for row, name in enumerate(names):
        usable = np.flatnonzero((days[row] >= min_days) & ~np.isnan(values[row]) & (np.array(peers, object) != name))
        rounded = np.round(values[row, usable], 6) + 0.0  # no negative zero
        best = np.lexsort((order[usable], -rounded))[:k]
        chosen = usable[best]
        columns = [pa.array([name] * len(best), pa.string()), pa.array([peers[i] for i in chosen], pa.string()), pa.array(days[row, chosen]), pa.array(rounded[best])]
        yield pa.RecordBatch.from_arrays(columns, names=["ticker", "peer", "days", "correlation"])


def correlated_tickers(metrics: DataFrame, k: int = 10, min_days: int = 60, group_size: int = 500) -> DataFrame:
    """For each ticker the ``k`` others with the highest correlation of daily returns, over the dates both have.

    Correlations are rounded to six decimals before they are ranked; ties go to the smaller ticker.  Pairs with
    fewer than ``min_days`` common dates are left out, and those where the returns of one are all equal on them.

    A task holds two groups of about ``group_size`` tickers, whatever their number; a series is sent to
    as many tasks as there are groups.  The work grows with the square of the tickers, as it must.
    """
    returns = metrics.where("daily_return_pct is not null")
    point = F.struct(F.unix_date("date").alias("day"), F.round(F.col("daily_return_pct") * 100).cast("long").alias("cents"))
    series = returns.groupBy("ticker").agg(F.array_sort(F.collect_list(point)).alias("points"))
    groups = int(series.count() / group_size) + 1
    group = F.pmod(F.xxhash64("ticker"), F.lit(groups)).cast("int")
    series = series.select(group.alias("group"), "ticker", F.col("points.day").alias("days"), F.col("points.cents").alias("cents"))

    # Every two groups meet once: a series goes to the tasks of its group and each other one.
    other = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    dealt = series.withColumn("other", other).withColumns({"low": F.least("group", "other"), "high": F.greatest("group", "other")}).drop("other")

    def compare(key, table):
        low, high = key[0].as_py(), key[1].as_py()
        left, right = (table.filter(pc.equal(table["group"], g)) for g in (low, high))
        batches = []
        if left.num_rows and right.num_rows:
            days, values = _correlations(left, right)
            names, peers = left["ticker"].to_pylist(), right["ticker"].to_pylist()
            batches += _best(names, peers, days, values, k, min_days)
            if low != high:
                batches += _best(peers, names, days.T, values.T, k, min_days)
        empty = pa.schema([("ticker", pa.string()), ("peer", pa.string()), ("days", pa.int64()), ("correlation", pa.float64())])
        return pa.Table.from_batches(batches, empty)

    best = dealt.groupBy("low", "high").applyInArrow(compare, _PAIRS)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")))
    return ranked.where(F.col("rank") <= k).select("ticker", F.col("rank").cast("int").alias("rank"), "peer", "days", "correlation")
