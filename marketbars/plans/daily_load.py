"""The daily job: load the requested tickers' trailing period and verify the target.

``daily_load`` selects the current bars of the requested tickers, keeps the
trailing look-back period, enriches them, appends them to a sink and
returns the run summary.  Rows are counted while they are written
(``DataFrame.observe``), so the data is read once.  ``daily_load_and_verify``
then describes the whole sink it wrote to.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.operators.metrics import enrich_bars
from marketbars.operators.reshape import filter_period
from marketbars.operators.summary import EmptyExtractError, verify_load
from marketbars.sources.landed import LandedTables

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.ArrayType(T.StringType())),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)


def daily_load(
    spark: SparkSession,
    current: DataFrame,
    symbols: DataFrame,
    tickers: Iterable[str],
    period: str,
    sink,
    as_of: dt.date | None = None,
    lag_scope: str = "company",
) -> DataFrame:
    """Append the enriched trailing period of ``tickers`` to ``sink``; return one summary row.

    ``current`` holds current bars (see ``operators.bars.current_bars``),
    whose tickers are already trimmed and upper-cased, so the ticker list
    is matched on the stored column itself and the predicate reaches the
    Parquet scan.  Raises ``EmptyExtractError`` when no requested ticker has a bar in the
    period; a single missing ticker among several is not an error.
    """
    tickers = list(tickers)
    wanted = sorted({t.strip().upper() for t in tickers})
    selected = current.where(F.col("ticker").isin(wanted))
    selected = filter_period(selected, period, as_of)
    if selected.isEmpty():
        raise EmptyExtractError(f"no bars for {tickers} in period {period}")
    metrics = enrich_bars(selected, symbols, lag_scope)
    seen = Observation("load")
    observed = metrics.observe(
        seen,
        F.count(F.lit(1)).alias("records_loaded"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    sink.append(observed)
    got = seen.get
    return spark.createDataFrame(
        [(tickers, got["records_loaded"], got["start_date"], got["end_date"])], SUMMARY_SCHEMA
    )


def daily_load_and_verify(
    spark: SparkSession,
    folder: str,
    tickers: Iterable[str],
    period: str,
    sink,
    as_of: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run ``daily_load`` from the landed tables, then verify the same sink.

    Verification runs only after the load succeeded; returns
    (summary, verification).
    """
    from marketbars.plans.metrics_jobs import load_current_bars

    tables = LandedTables(spark, folder)
    summary = daily_load(spark, load_current_bars(spark, folder), tables.symbols, tickers, period, sink, as_of)
    return summary, verify_load(sink.read(spark))
