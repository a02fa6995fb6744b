"""Plan shape: filters reach the scan, no single-partition steps, no Python in the data path."""

import datetime as dt

from marketbars.operators.bars import current_bars
from marketbars.operators.reshape import filter_period
from marketbars.sources.landed import LandedTables, scan_quotes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_plan_is_partitioned_and_python_free(spark, small_dir):
    from marketbars.plans.metrics_jobs import enrich_bars

    p = plan(enrich_bars(spark, small_dir))
    assert "SinglePartition" not in p
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in p
    # Over stored current bars: one shuffle lays out the series, one more
    # narrow one feeds the per-date sums, and the sums are broadcast back.
    assert p.count("Exchange hashpartitioning") <= 3
    assert "SortAggregate" not in p
    assert "BroadcastHashJoin" in p


def test_scan_quotes_filters_inside_the_scan_stage(spark, small_dir):
    p = plan(scan_quotes(spark, LandedTables(spark, small_dir).path("bar_extracts"), ["ORB"]))
    assert "Exchange" not in p
    assert "upper(trim(ticker" in p
    assert "ReadSchema" in p or "FileScan" in p


def test_period_bounds_reach_the_scan(spark, small_dir):
    t = LandedTables(spark, small_dir)
    df = filter_period(current_bars(t.bar_extracts, t.fetch_runs), "1y", as_of=dt.date(2025, 6, 30))
    formatted = df._jdf.queryExecution().executedPlan().treeString()
    explain = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(explain)
    assert "PushedFilters" in text and "date" in text.split("PushedFilters")[1].split("\n")[0]
    assert formatted


def test_top_movers_computes_metrics_once(spark, small_dir):
    from marketbars.plans.report_jobs import top_movers

    p = plan(top_movers(spark, small_dir))
    assert "Union" not in p


def test_ticker_selection_on_stored_bars_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from marketbars.plans.metrics_jobs import load_current_bars

    stored = load_current_bars(spark, small_dir).where(F.col("ticker").isin(["ORB", "KLP"]))
    explain = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = stored._jdf.queryExecution().explainString(explain)
    pushed = text.split("PushedFilters")[1].split("\n")[0]
    assert "In(ticker" in pushed


def test_checked_broadcast_falls_back_beyond_limit(spark):
    from marketbars.operators.joins import checked_broadcast

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(big.join(checked_broadcast(small, 50), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(big.join(checked_broadcast(small, 5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
