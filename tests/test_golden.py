"""Metrics of hand-built bars against values worked out independently."""

import math

import pytest

from marketbars.operators.metrics import enrich, enrich_global_lag
from tests.fixtures import INVALID, SIXTEEN, THREE, bars, d, names


def table(df, *cols):
    return {(r["ticker"], r["date"]): tuple(r[c] for c in cols) for r in df.collect()}


def same(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def check(got, expected, cols):
    assert set(got) == set(expected)
    for key, values in expected.items():
        for col, want, have in zip(cols, values, got[key]):
            assert same(want, have), (key, col, want, have)


N = None
COMMON = ("daily_range", "daily_range_pct", "mov_avg_14d", "avg_volume_7d", "volume_ratio", "cumulative_return")
COMMON_THREE = {
    ("AMZN", d(2)): (6, 6.12, 100, 1000, 1, 0),
    ("AMZN", d(3)): (12, 12, 105, 2000, 1.5, 10),
    ("AMZN", d(4)): (14, 14.58, 103, 2000, 1, -1),
    ("AAPL", d(2)): (2, 4.08, 50, 400, 1, 0),
    ("AAPL", d(3)): (6, 13.64, 47.5, 500, 1.2, -10),
    ("AAPL", d(4)): (10, 22.22, 49.67, 600, 1.33, 8),
    ("META", d(3)): (2, 10.53, 20, 100, 1, 0),
    ("META", d(4)): (6, 30, 22.5, 200, 1.5, 25),
}
LAGGED = ("previous_close", "daily_return_pct", "gap_pct", "volatility_7d", "sector_avg_return", "relative_performance")


def test_three_tickers_per_ticker_lag(spark):
    out = enrich(bars(spark, THREE), names(spark))
    check(table(out, *COMMON), COMMON_THREE, COMMON)
    expected = {
        ("AMZN", d(2)): (N, N, N, N, N, N),
        ("AMZN", d(3)): (100, 10, 2, N, 0, 10),
        ("AMZN", d(4)): (110, -10, -1.82, 14.14, 11.666667, -21.67),
        ("AAPL", d(2)): (N, N, N, N, N, N),
        ("AAPL", d(3)): (50, -10, -2, N, 0, -10),
        ("AAPL", d(4)): (45, 20, 2.22, 21.21, 11.666667, 8.33),
        ("META", d(3)): (N, N, N, N, 0, N),
        ("META", d(4)): (20, 25, 5, N, 11.666667, 13.33),
    }
    check(table(out, *LAGGED), expected, LAGGED)
    assert {r.company for r in out.collect()} == {"amazon", "apple", "meta"}


def test_three_tickers_global_lag(spark):
    out = enrich_global_lag(bars(spark, THREE), names(spark))
    check(table(out, *COMMON), COMMON_THREE, COMMON)
    expected = {
        ("AMZN", d(2)): (N, N, N, N, -50, N),
        ("AMZN", d(3)): (50, 120, 104, N, 1.783333, 118.22),
        ("AMZN", d(4)): (20, 395, 440, 194.45, 98.616667, 296.38),
        ("AAPL", d(2)): (100, -50, -50, N, -50, 0),
        ("AAPL", d(3)): (110, -59.09, -55.45, 6.43, 1.783333, -60.87),
        ("AAPL", d(4)): (99, -45.45, -53.54, 6.94, 98.616667, -144.07),
        ("META", d(3)): (45, -55.56, -55.56, N, 1.783333, -57.34),
        ("META", d(4)): (54, -53.7, -61.11, 1.32, 98.616667, -152.32),
    }
    check(table(out, *LAGGED), expected, LAGGED)


def test_frames_fill_and_slide(spark):
    cols = ("daily_return_pct", "mov_avg_14d", "volatility_7d", "avg_volume_7d", "volume_ratio", "cumulative_return")
    out = enrich(bars(spark, SIXTEEN), names(spark))
    expected = {
        ("AAPL", d(1)): (N, 101, N, 100, 1, 0),
        ("AAPL", d(2)): (0.99, 101.5, N, 150, 1.33, 0.99),
        ("AAPL", d(3)): (0.98, 102, 0.01, 200, 1.5, 1.98),
        ("AAPL", d(7)): (0.94, 104, 0.02, 400, 1.75, 5.94),
        ("AAPL", d(8)): (0.93, 104.5, 0.02, 500, 1.6, 6.93),
        ("AAPL", d(14)): (0.88, 107.5, 0.02, 1100, 1.27, 12.87),
        ("AAPL", d(15)): (0.88, 108.5, 0.02, 1200, 1.25, 13.86),
        ("AAPL", d(16)): (0.87, 109.5, 0.02, 1300, 1.23, 14.85),
    }
    got = table(out, *cols)
    check({k: got[k] for k in expected}, expected, cols)
    assert out.count() == 16


def test_invalid_closes_are_dropped_before_windows(spark):
    cols = (
        "previous_close", "daily_return_pct", "daily_range_pct", "gap_pct", "mov_avg_14d",
        "volatility_7d", "avg_volume_7d", "volume_ratio", "cumulative_return",
    )
    out = enrich(bars(spark, INVALID), names(spark))
    expected = {
        ("NFLX", d(2)): (N, N, N, N, 10, N, 0, N, 0),
        ("NFLX", d(9)): (10, 20, 18.18, N, 11, N, 0, N, 20),
        ("NFLX", d(10)): (12, 0.08, 8.7, 0, 11.34, 14.09, 15, 2, 20.1),
    }
    check(table(out, *cols), expected, cols)
    assert {r.company for r in out.collect()} == {"netflix"}


@pytest.mark.parametrize("rows", [THREE, SIXTEEN, INVALID])
def test_metric_columns_in_stored_order(spark, rows):
    from marketbars.schema import METRIC_COLUMNS

    assert tuple(enrich(bars(spark, rows), names(spark)).columns) == METRIC_COLUMNS
