"""Keyed upserts and append-only-new loads survive reruns and stops mid-way."""

import pytest
from marketbars.plans import load_jobs
from marketbars.plans.metrics_jobs import enrich_bars
from marketbars.sources.landed import LandedTables
from tests.helpers import _norm


def rows_of(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def test_runs_are_shuffled_once_unless_large(spark, small_dir):
    t = LandedTables(spark, small_dir)
    rows = load_jobs.enriched_runs(t)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows_of(load_jobs.enriched_runs(t, max_rows=60)) == rows_of(rows)
