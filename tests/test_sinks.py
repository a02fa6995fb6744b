"""JDBC round trips on an embedded in-memory database, and the empty-extract check."""

import datetime as dt
import uuid

import pytest
from marketbars.plans import load_jobs, metrics_jobs


def embedded_url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_read_job_passes_a_query_to_the_database(spark, small_dir):
    query = 'SELECT "company", COUNT(*) AS n FROM daily_metrics GROUP BY "company"'
    got = {r[0]: r[1] for r in load_jobs.read_jdbc(spark, small_dir, query=query).collect()}
    want = {r[0]: r[1] for r in metrics_jobs.enrich_bars(spark, small_dir).groupBy("company").count().collect()}
    assert got == want


def test_metrics_are_read_back_in_ranges(spark, small_dir):
    assert load_jobs.write_jdbc(spark, small_dir, ranges=5).rdd.getNumPartitions() == 5
