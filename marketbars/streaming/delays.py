"""How long bars take to arrive, hour by hour, as a stream that closes each hour once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import new_table_path
from marketbars.sources.landed import LandedTables
from marketbars.sources.stored import path_exists
from marketbars.streaming.jobs import read_bar_stream

WAIT_HOURS = 24  # after the end of an hour, for its late rows
_ROW = "run_id long, received_at timestamp, hour timestamp, delay long"
_END = "9000-01-01 00:00:00"


def _hour(at: Column) -> Column:
    """Start of the UTC clock hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(at) / 3600) * 3600)


def _counts() -> Column:
    """Whether a row arrived before its hour closed."""
    return F.unix_micros("received_at") < F.unix_micros("hour") + (WAIT_HOURS + 1) * 3_600_000_000


def _run(rows: DataFrame, path: str, checkpoint: str) -> None:
    rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path).awaitTermination()


def watch_delays(spark: SparkSession, bars_path: str, runs: DataFrame, root: str, max_files: int | None = None, end: bool = False) -> None:
    """Read the bars that have landed since the last call, in order of arrival, and publish the hours that closed.

    A row belongs to the hour in which its attempt was requested.  An hour closes 24 hours after its end.
    Rows received later go to ``<root>/late`` and change no hour.  Sums of open hours are kept in the
    stream's state; once a watermark shows that an hour is closed, they are written to ``<root>/closed``
    and dropped from the state.  Both tables and the state go on from their checkpoints after a
    stop, without loss or repeats.  Rows of attempts that ``runs`` lacks are ignored.

    ``end`` declares that nothing more will land, which closes all hours.
    """
    clock = f"{root}/clock"
    if not path_exists(spark, clock):
        spark.createDataFrame([], _ROW).write.parquet(clock)
    if end:
        mark = F.lit(_END).cast("timestamp")
        spark.range(1).select(F.lit(None).cast("long").alias("run_id"), mark.alias("received_at"), mark.alias("hour"), F.lit(0).cast("long").alias("delay")).write.mode("append").parquet(clock)

    attempts = runs.select("run_id", "requested_at")
    bars = read_bar_stream(spark, bars_path, max_files).select("run_id", "received_at").join(attempts, "run_id")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1_000_000)
    bars = bars.select("run_id", "received_at", _hour(F.col("requested_at")).alias("hour"), delay.cast("long").alias("delay"))
    _run(bars.where(~_counts()), f"{root}/late", f"{root}/_late_checkpoint")

    # The end mark is the only row of the clock.  It moves the watermark past every hour but its own,
    # so it is never published.
    on_time = bars.where(_counts()).unionByName(spark.readStream.schema(_ROW).parquet(clock))
    sums = on_time.withWatermark("hour", f"{WAIT_HOURS + 1} hours").groupBy("hour", "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("delay").alias("delay_seconds"), F.max("delay").alias("max_delay_seconds")
    )
    _run(sums, f"{root}/closed", f"{root}/_closed_checkpoint")


def closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """One row per closed hour: attempts, rows, mean and largest delay in seconds."""
    closed = spark.read.schema("hour timestamp, run_id long, rows long, delay_seconds long, max_delay_seconds long").parquet(f"{root}/closed")
    return closed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("rows").alias("rows"),
        (F.sum("delay_seconds") / F.sum("rows")).alias("mean_delay_seconds"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def stream_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delays of every hour, once the whole table has arrived."""
    tables, root = LandedTables(spark, folder), new_table_path(spark, "delivery_delays")
    watch_delays(spark, tables.path("bar_extracts"), tables.fetch_runs, root)
    watch_delays(spark, tables.path("bar_extracts"), tables.fetch_runs, root, end=True)
    return closed_hours(spark, root)
