"""Declared schemas of the landed tables and of the metrics table.

Landed data is always read with these schemas rather than inferred ones, so a
vendor file with a drifting type fails loudly at the scan instead of silently
changing the plan.
"""

from pyspark.sql import types as T

PRICE_FIELDS = ("open", "high", "low", "close")
VALUE_FIELDS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")

BAR_EXTRACTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in VALUE_FIELDS]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("period", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

SYMBOLS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The six watchlist tickers of the wide downloads and their column prefixes,
# in the order the vendor lays out the columns.
WATCHLIST = (
    ("ORB", "orb"),
    ("KLP", "klp"),
    ("TQN", "tqn"),
    ("MVX", "mvx"),
    ("ZEL", "zel"),
    ("QUL.B", "qul_b"),
)


def wide_quotes_schema(watchlist=WATCHLIST, fields=VALUE_FIELDS) -> T.StructType:
    """Schema of a wide download: run_id, date, then <prefix>_<field> doubles."""
    return T.StructType(
        [T.StructField("run_id", T.LongType()), T.StructField("date", T.DateType())]
        + [
            T.StructField(f"{prefix}_{field}", T.DoubleType())
            for _, prefix in watchlist
            for field in fields
        ]
    )


QUOTES_WIDE = wide_quotes_schema()

CURRENT_BAR_COLUMNS = (
    "ticker",
    "date",
    *VALUE_FIELDS,
    "run_id",
    "received_at",
)

# Columns of the stored metrics table, in order.
METRIC_COLUMNS = (
    "ticker",
    "date",
    "company",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
    "previous_close",
    "daily_return_pct",
    "daily_range",
    "daily_range_pct",
    "gap_pct",
    "mov_avg_14d",
    "volatility_7d",
    "avg_volume_7d",
    "volume_ratio",
    "sector_avg_return",
    "relative_performance",
    "cumulative_return",
)

# The documented database table: metrics by company, with the time of their load.
_NOT_IN_DATABASE = ("ticker", "date", "company", "dividends", "stock_splits")
DATABASE_TABLE = "date date, company string, {}, created_at timestamp".format(
    ", ".join(f"{c} double" for c in METRIC_COLUMNS if c not in _NOT_IN_DATABASE)
)

#: Bars as traded on the day; later splits and dividends do not change them.
TRADED_BARS = "ticker string, date date, " + ", ".join(f"{c} double" for c in VALUE_FIELDS)
