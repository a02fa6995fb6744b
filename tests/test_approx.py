"""Approximate queries keep the accuracy they promise, checked against exact answers."""

import math

import pytest

from pyspark.sql import functions as F

from marketbars.plans import metrics_jobs, quality_jobs, report_jobs
from marketbars.sources.landed import LandedTables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_return_quantiles_within_rank_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.ticker: r for r in report_jobs.approx_return_quantiles(spark, folder).collect()}
    metrics = metrics_jobs.enrich_bars(spark, folder).where(F.col("daily_return_pct").isNotNull())
    values = {}
    for r in metrics.select("ticker", "daily_return_pct").collect():
        values.setdefault(r.ticker, []).append(r.daily_return_pct)
    assert set(got) == set(values)
    for ticker, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ticker].n == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact_rank = math.ceil(q * n)
            reported = getattr(got[ticker], col)
            ranks = [i + 1 for i, v in enumerate(vals) if v == reported]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (ticker, q)


def test_top_tickers_report_every_heavy_ticker(spark, odd_dir):
    got = {r.ticker: r.approx_rows for r in quality_jobs.approx_top_tickers(spark, odd_dir).collect()}
    t = LandedTables(spark, odd_dir)
    exact = {
        r.t: r.n
        for r in t.bar_extracts.groupBy(F.upper(F.trim("ticker")).alias("t")).agg(F.count("*").alias("n")).collect()
    }
    total = sum(exact.values())
    for ticker, n in exact.items():
        if n >= 0.05 * total:
            assert ticker in got
        if n < 0.04 * total:
            assert ticker not in got
    for ticker, approx in got.items():
        assert abs(approx - exact[ticker]) <= 0.01 * exact[ticker]
