"""Checks on landed data: what was requested, delivered, repeated, restated or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import normalize_ticker, period_cutoff, weekdays_between
from marketbars.operators.bars import successful_attempts
from marketbars.sources.landed import conform_bars

QUARANTINE_REASONS = (
    "close_not_positive",
    "open_missing",
    "volume_missing",
    "low_not_positive",
    "high_below_low",
)


def requested_tickers(runs: DataFrame) -> DataFrame:
    """One row per attempt and distinct requested ticker (trimmed, upper-cased)."""
    return (
        runs.select("run_id", F.explode("tickers").alias("ticker"))
        .select("run_id", normalize_ticker(F.col("ticker")).alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def landed_counts(bars: DataFrame) -> DataFrame:
    """Landed rows per attempt and normalised ticker, repeats counted."""
    return bars.groupBy("run_id", normalize_ticker(F.col("ticker")).alias("ticker")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def fetch_run_audit(bars: DataFrame, runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per long attempt and ticker: requested?, rows delivered, known to the dictionary?"""
    long_runs = runs.where(F.col("layout") == "long")
    asked = requested_tickers(long_runs).withColumn("_asked", F.lit(True))
    got = landed_counts(bars.join(long_runs.select("run_id"), "run_id"))
    known = symbols.select("ticker", F.lit(True).alias("_known"))
    return (
        asked.join(got, ["run_id", "ticker"], "full")
        .join(known, "ticker", "left")
        .select(
            "run_id",
            "ticker",
            F.coalesce("_asked", F.lit(False)).alias("requested"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("_known", F.lit(False)).alias("known"),
        )
    )


def logical_run_outcomes(runs: DataFrame) -> DataFrame:
    """Resolve retries: per (job, logical_date), the attempts and the final outcome."""
    final = F.max_by(F.struct("run_id", "status"), F.struct("attempt", "run_id"))
    return (
        runs.groupBy("job", "logical_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("attempt").alias("final_attempt"),
            final.alias("_final"),
            F.bool_or(F.col("status") == "success").alias("succeeded"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .select(
            "job",
            "logical_date",
            "attempts",
            "final_attempt",
            F.col("_final.run_id").alias("final_run_id"),
            F.col("_final.status").alias("final_status"),
            "succeeded",
            "first_requested_at",
            "last_requested_at",
        )
    )


def failed_attempt_residue(bars: DataFrame, wide: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed attempts that still landed rows, and whether their logical run recovered."""
    failed = runs.where(F.col("status") == "failed").select("run_id", "job", "logical_date")
    recovered = runs.groupBy("job", "logical_date").agg(
        F.bool_or(F.col("status") == "success").alias("recovered")
    )
    landed = (
        bars.select("run_id")
        .unionAll(wide.select("run_id"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        failed.join(landed, "run_id")
        .join(recovered, ["job", "logical_date"])
        .select("run_id", "job", "logical_date", "rows", "recovered")
    )


def duplicate_rows_in_run(bars: DataFrame) -> DataFrame:
    """(run, ticker, day) keys landed more than once within one attempt."""
    return (
        bars.groupBy("run_id", normalize_ticker(F.col("ticker")).alias("ticker"), "date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def restatement_report(bars: DataFrame, runs: DataFrame, current: DataFrame) -> DataFrame:
    """Ticker-days whose close differs between successful deliveries."""
    ok = successful_attempts(runs).select("run_id")
    rows = conform_bars(bars).join(ok, "run_id").withColumn("ticker", normalize_ticker(F.col("ticker")))
    per_key = (
        rows.groupBy("ticker", "date")
        .agg(
            F.count_distinct("run_id").alias("attempts"),
            F.count_distinct("close").alias("distinct_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("distinct_closes") >= 2)
    )
    return per_key.join(
        current.select("ticker", "date", F.col("close").alias("current_close")), ["ticker", "date"], "left"
    )


def late_arrivals(extracts: DataFrame, runs: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Rows that landed over ``max_delay_seconds`` after the request, or before their period.

    ``extracts`` holds one row per (run_id, ticker, date) with its
    ``received_at``.  The period's end is the latest date among the
    attempt's own rows.
    """
    meta = runs.select("run_id", "requested_at", "period")
    as_of = extracts.groupBy("run_id").agg(F.max("date").alias("_as_of"))
    # Whole seconds, truncated toward zero also for rows stamped before their request.
    delay = ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000)).cast("long")
    cutoff = period_cutoff(F.col("period"), F.col("_as_of"))
    out = (
        extracts.join(meta, "run_id")
        .join(as_of, "run_id")
        .select(
            "run_id",
            "ticker",
            "date",
            delay.alias("delay_seconds"),
            F.coalesce(F.col("date") <= cutoff, F.lit(False)).alias("out_of_period"),
        )
    )
    return out.where((F.col("delay_seconds") > max_delay_seconds) | F.col("out_of_period"))


def quarantine_reasons(current: DataFrame) -> DataFrame:
    """Current bars with the list of checks each fails, in a fixed order."""
    c, o, v, lo, hi = (F.col(x) for x in ("close", "open", "volume", "low", "high"))
    checks = [
        F.when(c.isNull() | (c <= 0), F.lit(QUARANTINE_REASONS[0])),
        F.when(o.isNull(), F.lit(QUARANTINE_REASONS[1])),
        F.when(v.isNull(), F.lit(QUARANTINE_REASONS[2])),
        F.when(lo <= 0, F.lit(QUARANTINE_REASONS[3])),
        F.when(hi < lo, F.lit(QUARANTINE_REASONS[4])),
    ]
    return current.withColumn("reasons", F.array_compact(F.array(*checks)))


def split_quarantine(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with close > 0, quarantined rows with at least one reason)."""
    flagged = quarantine_reasons(current)
    quarantined = flagged.where(F.size("reasons") > 0).select("ticker", "date", "run_id", "reasons")
    close = F.col("close")
    clean = current.where((close > 0) & ~F.isnan(close))
    return clean, quarantined


def data_quality_summary(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ticker over successful deliveries: rows, repeats, attempts, bad closes, date span.

    Copies of a landed row are identical, so rows are first counted per
    (run, spelling, day) and the per-ticker figures are sums over those.
    """
    ok = successful_attempts(runs).select("run_id")
    close = F.col("close")
    bad = close.isNull() | F.isnan(close) | (close <= 0)
    per_row = (
        bars.join(ok, "run_id")
        .groupBy("run_id", F.col("ticker").alias("_raw"), "date")
        .agg(F.count(F.lit(1)).alias("_copies"), F.max(bad.cast("int")).alias("_bad"))
        .withColumn("ticker", normalize_ticker(F.col("_raw")))
    )
    return per_row.groupBy("ticker").agg(
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_distinct("run_id").alias("attempts"),
        F.sum(F.col("_copies") * F.col("_bad")).cast("long").alias("bad_close"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def unknown_tickers(bars: DataFrame, runs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Requested or delivered tickers the dictionary does not know."""
    asked = requested_tickers(runs).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("attempts_requesting")
    )
    landed = bars.groupBy(normalize_ticker(F.col("ticker")).alias("ticker")).agg(
        F.count(F.lit(1)).alias("rows_landed")
    )
    return (
        asked.join(landed, "ticker", "full")
        .join(symbols.select("ticker"), "ticker", "left_anti")
        .where(F.col("ticker").isNotNull())
        .select(
            "ticker",
            F.coalesce("attempts_requesting", F.lit(0)).cast("long").alias("attempts_requesting"),
            F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed"),
        )
    )


def calendar_gaps(current: DataFrame, min_missing: int = 3) -> DataFrame:
    """Holes of more than ``min_missing`` weekdays between consecutive bars of a ticker."""
    w = Window.partitionBy("ticker").orderBy("date")
    pairs = current.select("ticker", F.col("date").alias("gap_start"), F.lead("date").over(w).alias("gap_end"))
    return (
        pairs.where(F.col("gap_end").isNotNull())
        .withColumn("missing_weekdays", weekdays_between(F.col("gap_start"), F.col("gap_end")))
        .where(F.col("missing_weekdays") > min_missing)
    )


def top_tickers(bars: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Tickers holding at least ``min_share`` of all landed rows, with their row counts.

    Counting per ticker is a partial aggregate: each task reduces its rows to
    one count per ticker before the shuffle, so a ticker holding a third of
    the table costs no more than any other.  The total is one scalar.
    """
    counts = bars.groupBy(normalize_ticker(F.col("ticker")).alias("ticker")).agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return counts.where(F.col("approx_rows") >= F.lit(min_share * total))
