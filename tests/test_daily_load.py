"""The daily job on built bars: selection, period, load into a sink, summary and verification."""

import uuid

import pytest
from marketbars.plans.daily_load import daily_load
from marketbars.sources.sinks import JdbcSink, ParquetSink
from tests.fixtures import SIXTEEN, THREE, bars, d, names


def test_load_into_jdbc(spark):
    sink = JdbcSink(f"jdbc:derby:memory:daily_{uuid.uuid4().hex};create=true")
    daily_load(spark, bars(spark, THREE), names(spark), ["AAPL"], "max", sink)
    assert sink.read(spark).count() == 3


def test_period_moves_the_cumulative_base(spark, tmp_path):
    sink = ParquetSink(str(tmp_path / "stored"))
    out = daily_load(spark, bars(spark, SIXTEEN), names(spark), ["AAPL"], "5d", sink).first()
    assert out.records_loaded == 5 and out.start_date == d(12)
    last = sink.read(spark).orderBy("date").collect()[-1]
    assert last.cumulative_return == 3.57
