"""Trades of the crossover rule, and two price sources compared, on tables worked out by hand and against plain loops."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketbars.operators.backtest import crossover_trades
from marketbars.operators.reconcile import reconcile_prices
from marketbars.plans.metrics_jobs import adjust_history, current_bars
from marketbars.plans.quality_jobs import reconcile_price_sources

CLOSES = "ticker string, date date, close double"


def day(n):
    return dt.date(2024, 3, 4) + dt.timedelta(n)


def test_trades_are_filled_a_row_after_the_signal(spark):
    def series(ticker, signals, closes):
        return [(ticker, day(i), float(c), None if s == "?" else 1.0 * (s == "+"), 0.5) for i, (s, c) in enumerate(zip(signals, closes, strict=True))]

    rows = series("A", "-++--+-+", [9, 9, 10, 11, 12, 9, 20, 30])  # the last signal comes too late for a trade
    rows += series("B", "?+?-+-", [1, 2, 4, 5, 8, 6])  # the second trade is bought on the last row
    rows += series("C", "---", [1, 2, 3]) + series("D", "++", [5, 6])
    metrics = spark.createDataFrame(rows, "ticker string, date date, close_price double, mov_avg_7d double, mov_avg_14d double")
    got = [tuple(r) for r in crossover_trades(metrics).orderBy("ticker", "trade").collect()]
    assert got == [
        ("A", 1, day(2), 10.0, day(4), 12.0, 2, 20.0, 1.2, False),
        ("A", 2, day(6), 20.0, day(7), 30.0, 1, 50.0, pytest.approx(1.8), False),
        ("B", 1, day(2), 4.0, day(3), 5.0, 1, 25.0, 1.25, False),
        ("B", 2, day(5), 6.0, day(5), 6.0, 0, 0.0, 1.25, True),
        ("D", 1, day(1), 6.0, day(1), 6.0, 0, 0.0, 1.0, True),
    ]
    assert crossover_trades(metrics.limit(0)).count() == 0


def test_missing_days_and_returns_that_differ(spark):
    vendor = [("A", 0, 50.0), ("A", 1, 100.0), ("A", 2, 110.0), ("A", 4, 110.0), ("A", 5, 121.0), ("A", 6, 130.0), ("V", 1, 1.0)]
    file = [("A", 1, 10.0), ("A", 2, 11.2), ("A", 3, 11.0), ("A", 4, 11.2), ("A", 5, 12.6), ("A", 6, -1.0), ("A", 6, float("nan")), ("F", 1, 1.0)]
    vendor, file = (spark.createDataFrame([(t, day(n), c) for t, n, c in rows], CLOSES) for rows in (vendor + vendor[:3], file))
    got = [tuple(r) for r in reconcile_prices(vendor, file).orderBy("date").collect()]
    # Day 2 differs by exactly 2.00 points, which is within the limit; the file's last close is on day 5.
    assert got == [
        ("A", day(3), "missing_in_vendor", None, 11.0, None, None),
        ("A", day(5), "return_differs", 121.0, 12.6, 10.0, 12.5),
    ]
    assert reconcile_prices(vendor, file, 1.99).count() == 3
    assert reconcile_prices(vendor.limit(0), file).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sources_equal_a_plain_comparison(spark, request, which):
    folder = request.getfixturevalue(which)
    sources = []
    for bars in (current_bars(spark, folder), adjust_history(spark, folder)):
        closes = defaultdict(dict)
        for r in bars.select("ticker", "date", "close").collect():
            if r.close is not None and r.close > 0:
                closes[r.ticker][r.date] = r.close
        sources.append(closes)

    def change(new, old):
        return float((Decimal((new - old) / old * 100).quantize(Decimal("1e-8"), ROUND_HALF_UP)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = set()
    for ticker in sources[0].keys() & sources[1].keys():
        vendor, file = (s[ticker] for s in sources)
        last = None
        for date in sorted(vendor.keys() | file.keys()):
            if not max(min(vendor), min(file)) <= date <= min(max(vendor), max(file)):
                continue
            if date not in vendor or date not in file:
                expected.add((ticker, date, "missing_in_file" if date in vendor else "missing_in_vendor", None, None))
                continue
            if last:
                changes = change(vendor[date], vendor[last]), change(file[date], file[last])
                if abs(round(changes[0] * 100) - round(changes[1] * 100)) > 200:
                    expected.add((ticker, date, "return_differs", *changes))
            last = date
    got = [(r.ticker, r.date, r.issue, r.vendor_return, r.file_return) for r in reconcile_price_sources(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
