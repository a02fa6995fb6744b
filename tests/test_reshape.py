"""Reshaping and selection operators on small built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars import schema as S
from marketbars.operators import reshape as R
from marketbars.operators.metrics import enrich
from marketbars.sources.landed import conform_bars, scan_quotes
from tests.fixtures import SIXTEEN, THREE, bars, d, names

NAN = float("nan")


def wide_row(run_id, date, values):
    """A wide download row; ``values`` maps a column prefix to its seven fields."""
    row = [run_id, date]
    for _, prefix in S.WATCHLIST:
        row.extend(values.get(prefix, [None] * 7))
    return row


def test_unpivot_keeps_partial_groups_and_drops_empty_ones(spark):
    rows = [
        # Made-up download rows.
        wide_row(1, d(2), {"orb": [1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0], "klp": [None, None, None, 3.0, None, None, None]}),
        wide_row(1, d(3), {"mvx": [NAN] * 7, "zel": [NAN, 1.0, NAN, NAN, NAN, NAN, NAN]}),
    ]
    wide = spark.createDataFrame(rows, S.QUOTES_WIDE)
    out = {(r.date, r.ticker): r for r in R.unpivot_quotes(wide).collect()}
    assert set(out) == {(d(2), "ORB"), (d(2), "KLP"), (d(3), "ZEL")}
    assert out[(d(2), "KLP")].close == 3.0 and out[(d(2), "KLP")].open is None
    assert out[(d(3), "ZEL")].high == 1.0 and out[(d(3), "ZEL")].open is None


def test_unpivot_round_trips_long_bars(spark):
    long = bars(spark, THREE)
    prefixes = {"AMZN": "orb", "AAPL": "klp", "META": "tqn"}
    watch = [(t, p) for t, p in prefixes.items()]
    fields = ["open", "high", "low", "close", "volume"]
    wide = long.groupBy("date").pivot("ticker", list(prefixes)).agg(
        *[F.first(f).alias(f) for f in fields]
    )
    wide = wide.select(
        F.lit(7).cast("long").alias("run_id"),
        "date",
        *[F.col(f"{t}_{f}").alias(f"{p}_{f}") for t, p in prefixes.items() for f in fields],
    )
    back = R.unpivot_quotes(wide, watchlist=watch, fields=fields).drop("run_id")
    assert sorted(back.select("ticker", "date", *fields).collect()) == sorted(long.collect())


def test_lowercase_columns_keeps_spaces_and_dots(spark):
    df = spark.createDataFrame([(1, 2.0)], "`Date` int, `BRK.B_Stock Splits` double")
    assert R.lowercase_columns(df).columns == ["date", "brk.b_stock splits"]


def test_rename_columns_and_absent_names(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0)], "open double, close double, `stock splits` double")
    assert R.rename_columns(df).columns == ["open_price", "close_price", "stock_splits"]


@pytest.mark.parametrize("unmapped, expected", [("ticker", "msft"), ("null", None)])
def test_map_company_unknown_tickers(spark, unmapped, expected):
    df = spark.createDataFrame([("MSFT",), ("AAPL",)], "ticker string")
    out = dict(R.map_company(df, names(spark), unmapped).select("ticker", "company").collect())
    assert out == {"MSFT": expected, "AAPL": "apple"}


def test_map_company_is_case_sensitive(spark):
    df = spark.createDataFrame([("aapl",)], "ticker string")
    assert R.map_company(df, names(spark)).first().company == "aapl"


def test_filter_period_five_days(spark):
    kept = R.filter_period(bars(spark, SIXTEEN), "5d")
    assert sorted(r.date for r in kept.collect()) == [d(i) for i in range(12, 17)]
    last = enrich(kept, names(spark)).orderBy(F.col("date").desc()).first()
    assert last.cumulative_return == 3.57


def test_filter_period_ytd_and_max(spark):
    rows = [("AAPL", dt.date(2023, 12, 29), 1.0, 1.0, 1.0, 1.0, 1.0), ("AAPL", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = bars(spark, rows)
    assert R.filter_period(df, "ytd").count() == 1
    assert R.filter_period(df, "max").count() == 2
    assert R.filter_period(df, "max", as_of="2023-12-31").count() == 1


def test_filter_period_rejects_unknown_period(spark):
    with pytest.raises(ValueError):
        R.filter_period(bars(spark, SIXTEEN), "2w")


def test_filter_valid_rejects_nan_zero_negative_null(spark):
    rows = [("X", d(i), 1.0, 1.0, 1.0, c, 1.0) for i, c in enumerate([1.0, 0.0, -1.0, None, NAN, 0.01], 1)]
    assert sorted(r.close for r in R.filter_valid(bars(spark, rows)).collect()) == [0.01, 1.0]


def test_conform_bars_turns_nan_into_null(spark):
    df = spark.createDataFrame([(NAN, 1.0, NAN)], "open double, close double, `stock splits` double")
    row = conform_bars(df).first()
    assert row.open is None and row.close == 1.0 and row.stock_splits is None


def test_scan_quotes_matches_any_spelling(spark, tmp_path):
    rows = [
        # Made-up landed bars with stray case and spaces.
        (1, dt.datetime(2025, 1, 2, 8), d(2), " aapl", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (1, dt.datetime(2025, 1, 2, 8), d(2), "ZZZ", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (1, dt.datetime(2025, 1, 2, 8), d(3), "AAPL ", 1.0, 1.0, 1.0, NAN, 1.0, 0.0, 0.0),
    ]
    path = str(tmp_path / "bar_extracts.parquet")
    spark.createDataFrame(rows, S.BAR_EXTRACTS).write.parquet(path)
    out = scan_quotes(spark, path, ["AAPL", "QQQQ"]).collect()
    assert [r.ticker for r in out] == ["AAPL", "AAPL"]
    assert any(r.close != r.close for r in out)  # NaN is kept as stored


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_scan_quotes_reads_other_formats(spark, tmp_path, fmt):
    rows = [
        # Made-up landed bars.
        (1, dt.datetime(2025, 1, 2, 8), d(2), "orb", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
        (1, dt.datetime(2025, 1, 2, 8), d(2), "KLP", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
    ]
    path = str(tmp_path / f"bars.{fmt}")
    writer = spark.createDataFrame(rows, S.BAR_EXTRACTS).write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    out = scan_quotes(spark, path, ["ORB"], fmt=fmt).collect()
    assert [(r.ticker, r.close, r.date) for r in out] == [("ORB", 1.5, d(2))]
