"""Laws of the metrics: order and partitioning do not matter, series are independent."""


import pytest
from pyspark.sql import functions as F

from marketbars.operators.bars import current_bars
from marketbars.operators.metrics import enrich, enrich_global_lag
from marketbars.schema import METRIC_COLUMNS
from marketbars.sources.landed import LandedTables
from tests.fixtures import SIXTEEN, bars, names
from tests.helpers import _norm


def rows_of(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_result_ignores_row_order_and_partitioning(spark, request, which):
    t = LandedTables(spark, request.getfixturevalue(which))
    base = rows_of(enrich(current_bars(t.bar_extracts, t.fetch_runs), t.symbols))
    shuffled_bars = t.bar_extracts.repartition(7).orderBy(F.rand(3))
    shuffled_runs = t.fetch_runs.repartition(3)
    again = rows_of(enrich(current_bars(shuffled_bars, shuffled_runs), t.symbols))
    assert base == again


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_repeated_landed_rows_change_nothing(spark, request, which):
    t = LandedTables(spark, request.getfixturevalue(which))
    base = rows_of(current_bars(t.bar_extracts, t.fetch_runs))
    doubled = rows_of(current_bars(t.bar_extracts.unionAll(t.bar_extracts), t.fetch_runs))
    assert base == doubled


def test_global_lag_equals_ticker_lag_for_one_ticker(spark):
    one = bars(spark, SIXTEEN)
    assert rows_of(enrich(one, names(spark))) == rows_of(enrich_global_lag(one, names(spark)))


def test_adding_a_ticker_changes_only_cross_section_of_others(spark, small_dir):
    t = LandedTables(spark, small_dir)
    cur = current_bars(t.bar_extracts, t.fetch_runs)
    dropped = cur.select("ticker").distinct().orderBy("ticker").first().ticker
    full = enrich(cur, t.symbols).where(F.col("ticker") != dropped)
    without = enrich(cur.where(F.col("ticker") != dropped), t.symbols)
    own = [c for c in METRIC_COLUMNS if c not in ("sector_avg_return", "relative_performance")]
    assert rows_of(full.select(*own)) == rows_of(without.select(*own))


def test_later_dates_change_no_earlier_row(spark, small_dir):
    t = LandedTables(spark, small_dir)
    cur = current_bars(t.bar_extracts, t.fetch_runs)
    cut = cur.agg(F.percentile_approx("date", 0.5)).first()[0]
    early = enrich(cur.where(F.col("date") <= cut), t.symbols)
    full = enrich(cur, t.symbols).where(F.col("date") <= cut)
    assert rows_of(early) == rows_of(full)


def test_older_attempt_never_replaces_newer_bar(spark, small_dir):
    t = LandedTables(spark, small_dir)
    base = rows_of(current_bars(t.bar_extracts, t.fetch_runs))
    # An extra copy of every landed row attributed to a made-up attempt requested long before all others.
    old_runs = t.fetch_runs.select(
        (F.col("run_id") + F.lit(10**15)).alias("run_id"), "job", "logical_date", "attempt",
        F.lit("2000-01-01 00:00:00").cast("timestamp").alias("requested_at"),
        "tickers", "period", "layout", "status", "message",
    )
    old_rows = t.bar_extracts.withColumn("run_id", F.col("run_id") + F.lit(10**15)).withColumn(
        "close", F.col("close") * 2
    )
    merged = current_bars(t.bar_extracts.unionByName(old_rows), t.fetch_runs.unionByName(old_runs))
    assert base == rows_of(merged.where(F.col("run_id") < 10**15))
    assert merged.count() >= len(base)


def test_global_lag_same_by_dates_and_by_any_number_of_ranges(spark, small_dir):
    from marketbars.operators.metrics import prepare_bars, previous_close_global

    t = LandedTables(spark, small_dir)
    prepared = prepare_bars(current_bars(t.bar_extracts, t.fetch_runs), t.symbols)
    by_dates = rows_of(previous_close_global(prepared))
    assert sum(1 for r in by_dates if r[2] is None) == 1
    for ranges in (1, 5, 64):
        # A limit of zero rows per date forces the range-partitioned path.
        assert rows_of(previous_close_global(prepared, ranges=ranges, max_rows_per_date=0)) == by_dates
