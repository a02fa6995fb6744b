"""Data-quality operators on small built tables with edge cases.

All attempts, tickers and prices here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

from marketbars import schema as S
from marketbars.operators import quality as Q

UTC = dt.timezone.utc
NAN = float("nan")


def runs(spark, rows):
    """rows: (run_id, job, logical_date, attempt, requested_at, tickers, period, layout, status)."""
    return spark.createDataFrame([r + (None,) for r in rows], S.FETCH_RUNS)


def extracts(spark, rows):
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def bars(spark, rows):
    """rows: (ticker, date, open, high, low, close, volume, run_id)."""
    schema = "ticker string, date date, open double, high double, low double, close double, volume double, run_id long"
    return spark.createDataFrame(rows, schema)


def test_late_arrivals_delay_boundary_and_periods(spark):
    t0 = dt.datetime(2025, 3, 10, 12, 0, 0, tzinfo=UTC)
    r = runs(
        spark,
        [
            (1, "j", dt.date(2025, 3, 10), 1, t0, ["A"], "5d", "long", "success"),
            (2, "j", dt.date(2025, 3, 11), 1, t0, ["A"], "max", "long", "success"),
            (3, "j", dt.date(2025, 3, 12), 1, t0, ["A"], "ytd", "long", "success"),
        ],
    )
    e = extracts(
        spark,
        [
            (1, "A", dt.date(2025, 3, 7), t0 + dt.timedelta(seconds=3600)),  # on time, in period
            (1, "B", dt.date(2025, 3, 7), t0 + dt.timedelta(seconds=3601, microseconds=999)),  # late
            (1, "C", dt.date(2025, 3, 2), t0),  # 5 days before as_of 2025-03-07: out of period
            (1, "D", dt.date(2025, 3, 3), t0),  # inside (cutoff is exclusive)
            (2, "A", dt.date(1999, 1, 4), t0),  # 'max' keeps everything
            (3, "A", dt.date(2024, 12, 31), t0),  # before January 1 of the as_of year
            (3, "B", dt.date(2025, 1, 2), t0),
            (3, "C", dt.date(2025, 1, 3), t0 - dt.timedelta(seconds=7200, microseconds=500)),  # stamped early
        ],
    )
    got = {(x.run_id, x.ticker): (x.delay_seconds, x.out_of_period) for x in Q.late_arrivals(e, r).collect()}
    assert got == {(1, "B"): (3601, False), (1, "C"): (0, True), (3, "A"): (0, True)}


def test_quarantine_reasons_in_fixed_order(spark):
    rows = [
        ("A", dt.date(2025, 1, 2), None, 1.0, 2.0, -1.0, None, 7),
        ("B", dt.date(2025, 1, 2), 1.0, 1.0, 0.0, 1.0, 5.0, 7),
        ("C", dt.date(2025, 1, 2), 1.0, 2.0, 1.0, 1.5, 5.0, 7),
        ("D", dt.date(2025, 1, 2), 1.0, None, None, None, 5.0, 7),
    ]
    clean, quarantined = Q.split_quarantine(bars(spark, rows))
    got = {x.ticker: x.reasons for x in quarantined.collect()}
    assert got == {
        "A": ["close_not_positive", "open_missing", "volume_missing", "high_below_low"],
        "B": ["low_not_positive"],
        "D": ["close_not_positive"],
    }
    assert sorted(x.ticker for x in clean.collect()) == ["B", "C"]


def test_logical_run_outcome_takes_last_attempt_and_larger_run_on_ties(spark):
    t = dt.datetime(2025, 5, 1, 8, tzinfo=UTC)
    r = runs(
        spark,
        [
            (10, "j", dt.date(2025, 5, 1), 1, t, ["A"], "5d", "long", "failed"),
            (11, "j", dt.date(2025, 5, 1), 2, t + dt.timedelta(minutes=5), ["A"], "5d", "long", "success"),
            (12, "j", dt.date(2025, 5, 1), 2, t + dt.timedelta(minutes=6), ["A"], "5d", "long", "failed"),
            (20, "J", dt.date(2025, 5, 1), 1, t, ["A"], "5d", "long", "failed"),
        ],
    )
    got = {(x.job, x.final_run_id): x for x in Q.logical_run_outcomes(r).collect()}
    assert set(got) == {("j", 12), ("J", 20)}
    j = got[("j", 12)]
    assert (j.attempts, j.final_attempt, j.final_status, j.succeeded) == (3, 2, "failed", True)
    assert got[("J", 20)].succeeded is False


def test_calendar_gaps_count_only_weekdays(spark):
    rows = [
        ("A", dt.date(2025, 1, 3), 1.0, 1.0, 1.0, 1.0, 1.0, 1),  # Friday
        ("A", dt.date(2025, 1, 6), 1.0, 1.0, 1.0, 1.0, 1.0, 1),  # Monday: no weekday missing
        ("A", dt.date(2025, 1, 13), 1.0, 1.0, 1.0, 1.0, 1.0, 1),  # four weekdays missing
        ("A", dt.date(2025, 1, 17), 1.0, 1.0, 1.0, NAN, 1.0, 1),  # three missing: not reported
        ("B", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    got = [(x.ticker, x.gap_start, x.gap_end, x.missing_weekdays) for x in Q.calendar_gaps(bars(spark, rows)).collect()]
    assert got == [("A", dt.date(2025, 1, 6), dt.date(2025, 1, 13), 4)]


def test_unknown_and_audit_normalise_spellings(spark):
    t = dt.datetime(2025, 5, 1, 8, tzinfo=UTC)
    r = runs(
        spark,
        [
            (1, "j", dt.date(2025, 5, 1), 1, t, ["orb", " ORB", "ZZZ", None], "5d", "long", "success"),
            (2, "w", dt.date(2025, 5, 1), 1, t, ["ORB"], "5d", "wide", "success"),
        ],
    )
    landed = spark.createDataFrame([(1, "orb "), (1, "ORB"), (1, "QQQ"), (2, "ORB")], "run_id long, ticker string")
    symbols = spark.createDataFrame([("ORB",)], "ticker string")
    audit = {(x.run_id, x.ticker): (x.requested, x.rows, x.known) for x in Q.fetch_run_audit(landed, r, symbols).collect()}
    assert audit == {(1, "ORB"): (True, 2, True), (1, "ZZZ"): (True, 0, False), (1, "QQQ"): (False, 1, False)}
    unknown = {x.ticker: (x.attempts_requesting, x.rows_landed) for x in Q.unknown_tickers(landed, r, symbols).collect()}
    assert unknown == {"ZZZ": (1, 0), "QQQ": (0, 1)}


def test_data_quality_summary_counts_repeats_and_bad_closes(spark):
    t = dt.datetime(2025, 5, 1, 8, tzinfo=UTC)
    r = runs(
        spark,
        [
            (1, "j", dt.date(2025, 5, 1), 1, t, ["A"], "5d", "long", "success"),
            (2, "j", dt.date(2025, 5, 2), 1, t, ["A"], "5d", "long", "failed"),
        ],
    )
    row = lambda run, tick, day, close: (run, t, dt.date(2025, 4, day), tick, 1.0, 1.0, 1.0, close, 1.0, 0.0, 0.0)
    landed = spark.createDataFrame(
        [row(1, "A", 1, 1.0), row(1, "A", 1, 1.0), row(1, " a", 2, NAN), row(1, "A", 3, 0.0), row(2, "A", 9, 1.0)],
        S.BAR_EXTRACTS,
    )
    got = Q.data_quality_summary(landed, r).collect()
    assert [(x.ticker, x.rows, x.repeated_rows, x.attempts, x.bad_close, x.first_date, x.last_date) for x in got] == [
        ("A", 4, 1, 1, 2, dt.date(2025, 4, 1), dt.date(2025, 4, 3))
    ]
