"""Small hand-built bar tables.  All prices, volumes and names are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

NAMES = [("AMZN", "amazon"), ("AAPL", "apple"), ("META", "meta"), ("NFLX", "netflix")]


def d(day: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, day)


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def names(spark):
    return spark.createDataFrame(NAMES, "ticker string, company string")


# Three tickers, one listed a day later.
THREE = [
    ("AMZN", d(2), 100.0, 104.0, 98.0, 100.0, 1000.0),
    ("AMZN", d(3), 102.0, 112.0, 100.0, 110.0, 3000.0),
    ("AMZN", d(4), 108.0, 110.0, 96.0, 99.0, 2000.0),
    ("AAPL", d(2), 50.0, 51.0, 49.0, 50.0, 400.0),
    ("AAPL", d(3), 49.0, 50.0, 44.0, 45.0, 600.0),
    ("AAPL", d(4), 46.0, 55.0, 45.0, 54.0, 800.0),
    ("META", d(3), 20.0, 21.0, 19.0, 20.0, 100.0),
    ("META", d(4), 21.0, 26.0, 20.0, 25.0, 300.0),
]

# Sixteen days of one ticker: the frames fill up and start to slide.
SIXTEEN = [
    ("AAPL", d(i), 100.0 + i, 101.0 + i, 99.0 + i, 100.0 + i, 100.0 * i) for i in range(1, 17)
]

# Invalid closes, missing values and zero divisors.
INVALID = [
    ("NFLX", d(2), 10.0, 11.0, 0.0, 10.0, 0.0),
    ("NFLX", d(3), 10.0, 11.0, 9.0, 0.0, 50.0),
    ("NFLX", d(4), 10.0, 11.0, 9.0, -1.0, 50.0),
    ("NFLX", d(5), 10.0, 11.0, 9.0, None, 50.0),
    ("NFLX", d(8), 10.0, 11.0, 9.0, float("nan"), 50.0),
    ("NFLX", d(9), None, 13.0, 11.0, 12.0, None),
    ("NFLX", d(10), 12.0, 12.5, 11.5, 12.01, 30.0),
]
