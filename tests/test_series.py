"""Momentum figures, adjusted history and missing spans against plain loops and answers worked out by hand."""

import datetime as dt
import math
import random

import pytest

from marketbars.operators.adjustment import adjust_history
from marketbars.operators.fetch_plan import fetch_plan
from marketbars.operators.momentum import decayed_sums, momentum_indicators

DAY = dt.date(2024, 1, 1)
TRADED = "ticker string, date date, open double, high double, low double, close double, volume double, dividends double, stock_splits double"


def day(n):
    return DAY + dt.timedelta(n)


def ema(values, n):
    out = []
    for v in values:
        out.append(v if not out else out[-1] + 2 / (n + 1) * (v - out[-1]))
    return out


def strength(closes):
    changes = [b - a for a, b in zip(closes, closes[1:])]
    out, gain, loss = [None] * len(closes), None, None
    for i in range(14, len(closes)):
        up, down = max(changes[i - 1], 0), max(-changes[i - 1], 0)
        if gain is None:
            gain = sum(max(c, 0) for c in changes[:14]) / 14
            loss = sum(max(-c, 0) for c in changes[:14]) / 14
        else:
            gain, loss = (13 * gain + up) / 14, (13 * loss + down) / 14
        out[i] = 100 * gain / (gain + loss) if gain + loss else None
    return out


def test_momentum_equals_a_plain_loop(spark):
    draw = random.Random(1)
    series = {
        "LONG": [round(100 * math.exp(draw.gauss(0, 0.3)), 2) for _ in range(1500)],
        "FLAT": [5.0] * 40,
        "RISE": [float(i) for i in range(1, 31)],
        "STOP": [1.0, 2.0, 1.5] + [7.0] * 3000,  # the last change stays in the index for ever
        "ONE": [3.0],
    }
    rows = [(t, day(i), c) for t, closes in series.items() for i, c in enumerate(closes)]
    draw.shuffle(rows)
    metrics = spark.createDataFrame(rows, "ticker string, date date, close_price double")
    got = {(r.ticker, r.date): r for r in momentum_indicators(metrics).collect()}
    assert len(got) == len(rows)
    for ticker, closes in series.items():
        fast, slow = ema(closes, 12), ema(closes, 26)
        macd = [a - b for a, b in zip(fast, slow)]
        for i, want in enumerate(zip(fast, slow, macd, ema(macd, 9), strength(closes))):
            row = got[ticker, day(i)]
            for have, w in zip((row.ema_12, row.ema_26, row.macd, row.macd_signal, row.rsi_14), want):
                assert (have is None) == (w is None), (ticker, i)
                assert w is None or abs(have - w) <= 0.00500001, (ticker, i, have, w)
    assert got["RISE", day(29)].rsi_14 == 100.0 and got["FLAT", day(39)].rsi_14 is None


def test_decayed_sums_are_exact_over_any_length(spark):
    rows = spark.createDataFrame([("A", day(i), 1.0 if i == 0 else 0.0) for i in range(700)], "ticker string, date date, x double")
    got = [r.x for r in decayed_sums(rows, {"x": 0.5}).orderBy("date").collect()]
    assert got == [0.5**i for i in range(700)]


def test_momentum_of_no_rows(spark):
    empty = spark.createDataFrame([], "ticker string, date date, close_price double")
    assert momentum_indicators(empty).count() == 0


def traded(spark, rows):
    """Bars with equal prices: (ticker, day, close, dividend, split)."""
    return spark.createDataFrame([(t, day(n), c, c, c, c, 100.0, d, s) for t, n, c, d, s in rows], TRADED)


def test_dividends_count_in_the_shares_of_their_day(spark):
    rows = [
        ("A", 0, 120.0, 5.0, 0.0),  # nothing before it
        ("A", 1, 100.0, 0.0, 0.0),
        ("A", 2, None, 0.0, 2.0),  # halves the price, on a day without a close
        ("A", 3, 45.0, 5.0, 0.0),  # a tenth of 100 / 2
        ("A", 4, 15.0, 3.0, 3.0),  # a fifth of 45 / 3
        ("A", 4, 15.0, 3.0, 3.0),
        ("A", 5, 15.0, 99.0, -1.0),  # more than the price, and no split
        ("B", 0, 7.0, None, float("nan")),
        ("B", 1, float("inf"), 0.0, float("inf")),
    ]
    got = {(r.ticker, (r.date - DAY).days): r for r in adjust_history(traded(spark, rows)).collect()}
    factors = {(k): r.price_factor for k, r in got.items()}
    assert factors == pytest.approx(
        {("A", 0): 0.12, ("A", 1): 0.12, ("A", 2): 0.24, ("A", 3): 0.8 / 3, ("A", 4): 1.0, ("A", 5): 1.0, ("B", 0): 1.0, ("B", 1): 1.0}
    )
    assert got["A", 1].close == pytest.approx(12.0) and got["A", 1].volume == 600.0
    assert got["A", 2].open is None and got["A", 2].volume == 300.0
    assert (got["B", 0].close, got["B", 1].close, got["B", 1].volume) == (7.0, None, 100.0)
    assert adjust_history(traded(spark, rows).limit(0)).count() == 0


def test_history_is_adjusted_with_one_shuffle(spark):
    bars = traded(spark, [("A", 0, 1.0, 0.0, 0.0)])
    plan = adjust_history(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SinglePartition" not in plan


def test_history_equals_event_by_event_adjustment(spark):
    draw = random.Random(4)
    rows = []
    for t in "PQ":
        for n in range(60):
            close = draw.choice([None, 0.0, float("nan")]) if draw.random() < 0.2 else draw.uniform(5, 50)
            rows.append((t, n, close, draw.choice([0.0, 0.0, 0.0, 1.0, 60.0, None]), draw.choice([0.0] * 6 + [2.0, 0.5, 1.5])))
    got = {(r.ticker, (r.date - DAY).days): r.price_factor for r in adjust_history(traded(spark, rows)).collect()}
    for t in "PQ":
        own = [r for r in rows if r[0] == t]
        factors = [1.0] * 60
        for _, n, _, d, s in own:
            valid = [i for i in range(n) if own[i][2] and own[i][2] > 0]
            effect = 1 / s if s else 1.0
            if d and valid:
                p = own[valid[-1]][2]
                for i in range(valid[-1] + 1, n + 1):
                    p /= own[i][4] or 1.0
                effect *= 1 - d / p if d < p else 1.0
            factors[:n] = [f * effect for f in factors[:n]]
        assert [got[t, n] for n in range(60)] == pytest.approx(factors, rel=1e-9)


def test_missing_spans_by_hand(spark):
    # Trading days are 0, 1, 2, 4, 5 and 8; X is not listed but trades on day 8.
    bars = [("A", 0), ("A", 1), ("B", 2), ("A", 5), ("B", 4), ("X", 8), ("A", 1)]
    bars = spark.createDataFrame([(t, day(n), 1.0) for t, n in bars] + [("A", day(7), 0.0), ("A", day(2), None)], "ticker string, date date, close double")
    listed = [("A", day(0), None), ("B", day(1), day(5)), ("C", day(3), day(100)), ("D", day(9), None), ("E", day(6), day(8)), ("F", day(-9), day(1))]
    symbols = spark.createDataFrame(listed, "ticker string, listed_on date, delisted_on date")
    got = sorted((r.ticker, (r.first_date - DAY).days, (r.last_date - DAY).days, r.missing_days) for r in fetch_plan(bars, symbols).collect())
    assert got == [("A", 2, 4, 2), ("A", 8, 8, 1), ("B", 1, 1, 1), ("C", 4, 8, 3), ("F", 0, 0, 1)]
    assert fetch_plan(bars.limit(0), symbols).count() == 0
