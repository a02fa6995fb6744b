"""Reports about months, bursts and delays on small tables worked out by hand, and against plain versions."""

import datetime as dt

import pytest

from marketbars.operators.as_known import latest_as_known
from marketbars.operators.bars import current_bars
from marketbars.operators.bursts import delivery_bursts
from marketbars.operators.metrics import enrich
from marketbars.operators.returns import market_returns, value_at_risk
from marketbars.plans.report_jobs import latest_rows
from marketbars.sources.landed import LandedTables
from marketbars.streaming.delays import closed_hours, watch_delays

UTC = dt.timezone.utc
LATEST = ("close_price", "daily_return_pct", "mov_avg_14d", "volatility_7d", "cumulative_return")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_months_equal_the_metrics_of_the_attempts_until_then(spark, request, which):
    t = LandedTables(spark, request.getfixturevalue(which))
    runs = t.fetch_runs.where("status = 'success'")
    got = {}
    for r in latest_as_known(t.bar_extracts, t.fetch_runs).collect():
        got.setdefault(r.month_end, {})[r.ticker] = (r.date, *[r[c] for c in LATEST])
    first, last = (d.date() for d in runs.selectExpr("min(requested_at)", "max(requested_at)").first())
    months = [(y, m) for y in range(first.year, last.year + 1) for m in range(1, 13) if (first.year, first.month) <= (y, m) <= (last.year, last.month)]
    for y, m in months[:: max(1, len(months) // 4)] + months[-1:]:
        following = dt.datetime(y + m // 12, m % 12 + 1, 1, tzinfo=UTC)
        known = enrich(current_bars(t.bar_extracts, runs.where(runs.requested_at < following)), t.symbols)
        want = {r.ticker: (r.date, *[r[c] for c in LATEST]) for r in latest_rows(known).collect()}
        assert got.get((following - dt.timedelta(days=1)).date(), {}) == want


def test_a_correction_counts_from_the_month_in_which_it_is_fetched(spark):
    def at(month, day, hour=0):
        return dt.datetime(2025, month, day, hour, tzinfo=UTC)

    runs = spark.createDataFrame(
        [(1, at(1, 31, 23), "success", "long"), (2, at(3, 1), "success", "long"), (3, at(3, 2), "failed", "long"), (4, at(4, 1), "success", "wide")],
        "run_id long, requested_at timestamp, status string, layout string",
    )
    one, two = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    bars = [(1, "A", one, 10.0), (1, "A", two, 11.0), (2, "a ", two, 0.0), (3, "A", two, 99.0)]
    bars = spark.createDataFrame([(r, t, d, c, c, c, c, 1.0, 0.0, 0.0, at(5, 1)) for r, t, d, c in bars],
        "run_id long, ticker string, date date, open double, high double, low double, close double, volume double, dividends double, stock_splits double, received_at timestamp",
    )
    got = [(r.month_end.month, r.date, r.close_price, r.cumulative_return) for r in latest_as_known(bars, runs).orderBy("month_end").collect()]
    assert got == [(1, two, 11.0, 10.0), (2, two, 11.0, 10.0), (3, one, 10.0, 0.0), (4, one, 10.0, 0.0)]


def test_value_at_risk_counts_equal_returns_separately(spark):
    rows = [("A", float(v)) for v in [-5, -5, -5, -4] + [1] * 37] + [("B", -9.0), ("B", None), ("C", None)]
    got = {r.ticker: tuple(r)[1:] for r in value_at_risk(spark.createDataFrame(rows, "ticker string, daily_return_pct double")).collect()}
    assert got == {
        "A": (41, -5.0, -5.0, -5.0, -5.0, -5.0),
        "B": (1, -9.0, -9.0, -9.0, -9.0, -9.0),
        None: (42, -5.0, round(-19 / 3, 6), -9.0, -9.0, -9.0),
    }


def test_levels_of_the_market_add_up(spark):
    day = dt.date(2025, 3, 4)
    metrics = spark.createDataFrame([("A", day, 1.0), ("A", day + dt.timedelta(1), 2.0), ("B", day, -3.0), ("X", day, 0.0), ("X", day, None)], "ticker string, date date, daily_return_pct double")
    symbols = spark.createDataFrame([("A", "N", "Tech"), ("B", "N", None)], "ticker string, exchange string, sector string")
    rows = market_returns(metrics, symbols).collect()
    got = {(r.level, r.exchange, r.sector, r.ticker): (r.tickers, r.returns, r.mean_return, r.stddev_return, r.min_return, r.max_return) for r in rows}
    assert len(got) == len(rows) == 3 + 3 + 2 + 2 + 1
    assert got["exchange", "N", None, None] == (2, 3, 0.0, 2.645751, -3.0, 2.0)
    assert got["sector", None, None, None] == (2, 2, -1.5, 2.12132, -3.0, 0.0)
    assert got["market", None, None, None] == (3, 4, 0.0, 2.160247, -3.0, 2.0)
    assert got["ticker", None, None, "X"] == (1, 1, 0.0, None, 0.0, 0.0)


def test_a_row_between_two_bursts_joins_them(spark):
    def landed(*minutes):
        rows = [(i % 2, " abc"[i % 2 :], dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
        return spark.createDataFrame(rows, "run_id long, ticker string, received_at timestamp")

    def found(df):
        return [(r.burst_start.minute, r.burst_end.minute, r.rows, r.attempts, r.tickers, r.peak_rows) for r in delivery_bursts(df).orderBy("burst_start").collect()]

    assert found(landed(0, 0.5, 29.9, 59.9)) == [(0, 29, 3, 2, 1, 2), (59, 59, 1, 1, 1, 1)]
    assert found(landed(0, 0.5, 29.9, 59.9, 40)) == [(0, 59, 5, 2, 1, 2)]
    assert found(landed(1).limit(0)) == []


def test_hours_close_once_whatever_comes_late(spark, tmp_path):
    """Made-up deliveries in four batches; the watch stops and starts between them."""
    start = dt.datetime(2025, 1, 1, 9, tzinfo=UTC)

    def hours(h):
        return start + dt.timedelta(hours=h)

    runs = spark.createDataFrame([(1, hours(0.5)), (2, hours(0.75)), (3, hours(30)), (4, hours(80))], "run_id long, requested_at timestamp")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(*rows):
        spark.createDataFrame(rows, "run_id long, received_at timestamp").coalesce(1).write.mode("append").parquet(landing)
        watch_delays(spark, landing, runs, root)
        return {r.hour.replace(tzinfo=UTC) if r.hour.tzinfo is None else r.hour: tuple(r)[1:] for r in closed_hours(spark, root).collect()}

    assert land((1, hours(1)), (1, hours(1)), (2, hours(1.75)), (99, hours(2))) == {}
    assert land((1, hours(24.5)), (3, hours(30.5))) == {hours(0): (2, 4, (1800 + 1800 + 3600 + 86400) / 4, 86400)}
    closed = land((2, hours(31)), (4, hours(80.25)))  # the first is late
    assert closed == {hours(0): (2, 4, 23400.0, 86400), hours(30): (1, 1, 1800.0, 1800)}
    watch_delays(spark, landing, runs, root, end=True)
    assert closed_hours(spark, root).count() == 3
    assert [r.run_id for r in spark.read.parquet(f"{root}/late").collect()] == [2]
    watch_delays(spark, landing, runs, root, end=True)
    assert closed_hours(spark, root).selectExpr("sum(rows)").first()[0] == 6
