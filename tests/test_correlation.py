"""Correlated tickers against numpy over all pairs, in one group and in several."""

import datetime as dt

import numpy as np
import pytest

from marketbars.operators.correlation import correlated_tickers


@pytest.mark.parametrize("group_size", [1000, 4])
def test_equals_all_pairs(spark, group_size):
    draw = np.random.default_rng(2)
    market = draw.normal(0, 2, 90)
    returns = {f"T{i:02}": np.round(market * draw.uniform(-1, 1) + draw.normal(0, 1, 90), 2) for i in range(20)}
    returns["SAME"] = returns["T03"]
    returns["FLAT"] = np.zeros(90)
    returns["DOWN"] = -returns["T03"]
    listed = {t: sorted(draw.choice(90, draw.integers(50, 91), replace=False)) for t in returns}
    rows = [(t, dt.date(2025, 1, 1) + dt.timedelta(int(d)), float(returns[t][d])) for t in returns for d in listed[t]] + [("NONE", dt.date(2025, 1, 1), None)]
    metrics = spark.createDataFrame(rows, "ticker string, date date, daily_return_pct double")
    got = {}
    for r in correlated_tickers(metrics, 5, 45, group_size).orderBy("ticker", "rank").collect():
        got.setdefault(r.ticker, []).append((r.peer, r.days, r.correlation))
    for t in returns:
        pairs = []
        for p in returns:
            days = np.intersect1d(listed[t], listed[p])
            if p != t and len(days) >= 45 and "FLAT" not in (t, p):
                pairs.append((p, len(days), round(float(np.corrcoef(returns[t][days], returns[p][days])[0, 1]), 6)))
        assert got.get(t, []) == sorted(pairs, key=lambda x: (-x[2], x[0]))[:5]


def test_no_returns(spark):
    empty = spark.createDataFrame([], "ticker string, date date, daily_return_pct double")
    assert correlated_tickers(empty).count() == 0
