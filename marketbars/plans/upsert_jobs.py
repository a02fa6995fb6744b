"""Re-runnable loads: keyed upserts of the metrics table and append-only-new loads.

Successful long attempts are applied in request order (requested_at, then
run_id), grouped into batches by a calendar unit of their request time.
Each batch is one Spark job; a ledger of applied attempts makes a rerun or a
restart after a failure skip what is already in and finish the rest.  The
ledger also keeps how many rows each attempt had, so an attempt whose rows
landed in part after it was applied is applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.operators.bars import run_extracts, successful_attempts
from marketbars.operators.incremental import MetricsStore, landed_rows
from marketbars.operators.reshape import filter_valid
from marketbars.plans.load_jobs import enrich_runs, large_runs
from marketbars.schema import METRIC_COLUMNS
from marketbars.session import new_table_path
from marketbars.sources.landed import LandedTables
from marketbars.sources.stored import append_parquet, path_exists, read_parquet, store_table
from marketbars.sources.versioned import VersionedTables


def landed_attempts(tables: LandedTables) -> DataFrame:
    """Successful long attempts with the number of ``rows`` landed for each.

    The counts are stored, so rows that land while a load runs are never counted as applied.
    """
    landed = tables.bar_extracts.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    attempts = successful_attempts(tables.fetch_runs, "long").select("run_id", "requested_at")
    attempts = attempts.join(landed, "run_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return store_table(attempts, "landed-attempts")[0]


def pending_attempts(attempts: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Attempts that were not applied yet, or have more rows than when they were."""
    if applied is None:
        return attempts
    applied = applied.select(F.col("id").alias("run_id"), F.coalesce("rows", F.lit(-1)).alias("known"))
    return attempts.join(applied, "run_id", "left").where("known is null or rows > known").drop("known")


def pending_batches(attempts: DataFrame, applied: DataFrame | None, unit: str) -> list:
    """Batch keys (request time truncated to ``unit``) of pending attempts, in order.

    One key per calendar unit comes back to the driver, never run ids.
    """
    keys = pending_attempts(attempts, applied).select(F.date_trunc(unit, "requested_at").alias("k")).distinct().orderBy("k")
    return [r.k for r in keys.collect()]


def apply_attempts(store: MetricsStore, tables: LandedTables, unit: str = "quarter") -> MetricsStore:
    """Apply every pending attempt to ``store``, batch by batch."""
    attempts = landed_attempts(tables)
    rows = landed_rows(tables.bar_extracts, tables.fetch_runs)
    for key in pending_batches(attempts, store.tables.applied("run"), unit):
        batch = pending_attempts(attempts, store.tables.applied("run"))
        batch = batch.where(F.date_trunc(unit, "requested_at") == F.lit(key)).select("run_id", "rows")
        store.apply(rows.join(batch, "run_id", "left_semi"), "run", batch.withColumnRenamed("run_id", "id"))
    return store


def merge_metrics(spark: SparkSession, folder: str, unit: str = "quarter") -> DataFrame:
    """The metrics table kept current by upserting each quarter of attempts in request order."""
    tables = LandedTables(spark, folder)
    store = MetricsStore(VersionedTables(spark, new_table_path(spark, "merged_metrics")), tables.symbols)
    apply_attempts(store, tables, unit)
    return store.metrics()


def append_new_runs(
    spark: SparkSession, tables: LandedTables, target: str, ledger: VersionedTables, unit: str = "quarter"
) -> None:
    """Append each run's enriched rows only for ticker-days the target lacks.

    Within a batch the earliest run (request order) of each ticker-day wins,
    unless the target holds that ticker-day from an earlier batch.  A batch
    whose append landed but whose ledger commit did not is harmless to
    repeat: its rows are found already stored.

    A batch enriches its own runs only.  New ticker-days are marked on the
    bars before, so that the wider metric rows need not be compared.
    """
    attempts = landed_attempts(tables)
    large = large_runs(tables.bar_extracts)
    first = Window.partitionBy("ticker", "date").orderBy("requested_at", "run_id")
    for key in pending_batches(attempts, ledger.applied("run"), unit):
        batch = attempts.where(F.date_trunc(unit, "requested_at") == F.lit(key)).select("run_id", "rows")
        runs = tables.fetch_runs.join(batch, "run_id", "left_semi")
        bars = filter_valid(run_extracts(tables.bar_extracts, runs, "long", ["ticker", "date"]))
        bars = bars.join(runs.select("run_id", "requested_at"), "run_id").withColumn("_new", F.row_number().over(first) == 1)
        if path_exists(spark, target):
            # A first append that failed can leave an empty folder, which has no schema of its own.
            stored = read_parquet(spark, target, "ticker string, date date").distinct().withColumn("_stored", F.lit(True))
            bars = bars.join(stored, ["ticker", "date"], "left").withColumn("_new", F.col("_new") & F.col("_stored").isNull())
        candidates = enrich_runs(bars, tables.symbols, large, ["_new"]).where("_new").drop("_new")
        append_parquet(candidates, target)
        ledger.commit(0, {"target": target}, "run", batch.withColumnRenamed("run_id", "id"))


def append_new_only(spark: SparkSession, folder: str, unit: str = "quarter") -> DataFrame:
    """The target after loading every run, appending only ticker-days not yet stored."""
    tables = LandedTables(spark, folder)
    root = new_table_path(spark, "new_only")
    target = f"{root}/metrics"
    append_new_runs(spark, tables, target, VersionedTables(spark, f"{root}/ledger"), unit)
    return read_parquet(spark, target).select("run_id", *METRIC_COLUMNS)
