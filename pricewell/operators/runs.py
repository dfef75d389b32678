"""Operations reports over the ingestion run log and the quality log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.columns import utc_date
from pricewell.operators.reports import ranked

RUN_COLUMNS = (
    "log_id", "batch_id", "run_started_at", "run_ended_at", "symbols_total", "symbols_ok",
    "symbols_failed", "rows_inserted", "status", "message",
)
QUALITY_COLUMNS = (
    "check_id", "batch_id", "check_name", "check_target", "failed_records", "severity",
    "passed", "details", "checked_at",
)


def duration_seconds(start: str = "run_started_at", end: str = "run_ended_at"):
    """Whole seconds between two instants, rounded half away from zero; NULL while running."""
    micros = (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))).cast("decimal(20,0)")
    return F.round(micros / F.lit(1_000_000), 0).cast("int")


def recent_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """The newest runs by start time (ties: greater log_id), rank 1 newest."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    order = [F.col("run_started_at").desc(), F.col("log_id").desc()]
    top = runs.orderBy(*order).limit(limit)
    return ranked(top, order).select("rank", *RUN_COLUMNS, duration_seconds().alias("duration_seconds"))


def latest_checked_batch(results: DataFrame) -> DataFrame:
    """One row: the batch of the newest quality row with a batch (ties: greater check_id)."""
    return results.where(F.col("batch_id").isNotNull()).agg(
        F.max_by("batch_id", F.struct("checked_at", "check_id")).alias("batch_id")
    )


def latest_quality_results(results: DataFrame, limit: int = 50) -> DataFrame:
    """Rows of the most recently checked batch, failed errors first, reruns included."""
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    rows = results.join(latest_checked_batch(results), "batch_id", "left_semi")
    order = [
        F.col("passed").asc(), F.col("severity").asc(), F.col("check_name").asc(),
        F.col("checked_at").desc(), F.col("check_id").desc(),
    ]
    top = rows.orderBy(*order).limit(limit)
    return ranked(top, order).select("rank", *QUALITY_COLUMNS)


def quality_tally(latest_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Totals over the rows shown by ``latest_quality_results``; one row even when empty."""
    counts = latest_rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed")).cast("bigint").alias("passed"),
        F.count_if(~F.col("passed")).cast("bigint").alias("failed"),
    )
    return latest_checked_batch(results).crossJoin(counts).select("batch_id", "total", "passed", "failed")


def latest_batch_id(runs: DataFrame) -> DataFrame:
    """The batch of the most recently started run, whatever its status."""
    return runs.agg(F.max_by("batch_id", F.struct("run_started_at", "log_id")).alias("batch_id"))


def results_of_batch(log: DataFrame, earlier: DataFrame, batch_id: str | None) -> DataFrame:
    """The batch's rows of the quality log; ``is_new`` marks those that ``earlier`` lacks.

    Without a batch only the new rows are returned, as others without one belong to other gates.
    """
    known = earlier.select("check_id").distinct().withColumn("_known", F.lit(True))
    rows = log.join(known, "check_id", "left").withColumn("is_new", F.col("_known").isNull())
    wanted = F.col("is_new") if batch_id is None else F.col("batch_id") == batch_id
    return rows.where(wanted).select(
        "batch_id", "check_name", "check_target", "failed_records", "severity", "passed", "checked_at", "is_new")


def run_summary(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Each run beside the quality checks logged for its batch."""
    failed = ~F.col("passed")
    checks = results.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("checks_total"),
        F.count_if(F.col("passed")).alias("checks_passed"),
        F.count_if(failed & (F.col("severity") == "ERROR")).alias("errors"),
        F.count_if(failed & (F.col("severity") == "WARN")).alias("warnings"),
    )
    counts = ("checks_total", "checks_passed", "errors", "warnings")
    return runs.join(checks, "batch_id", "left").select(
        "log_id", "batch_id", "status", "symbols_total", "symbols_ok", "symbols_failed", "rows_inserted",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def run_status_daily(runs: DataFrame) -> DataFrame:
    """Per UTC run date: runs by final status and the rows they reported."""
    status = F.col("status")
    return runs.groupBy(utc_date("run_started_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(status == s).cast("bigint").alias(s.lower()) for s in ("SUCCESS", "PARTIAL", "FAILED", "RUNNING")],
        F.coalesce(F.sum("symbols_failed"), F.lit(0)).cast("bigint").alias("symbols_failed"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_reported"),
    )


def landed_per_batch(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Landed rows, distinct ids and distinct symbols of the given batches.

    The landing table is first narrowed to the wanted batches, then counted
    with map-side partial aggregation.
    """
    wanted = raw.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
    return wanted.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("id").alias("landed_ids"),
        F.count_distinct("symbol").alias("landed_symbols"),
    )


def stuck_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Runs that never finished, with what their batch actually landed."""
    stuck = runs.where((F.col("status") == "RUNNING") | F.col("run_ended_at").isNull())
    landed = landed_per_batch(raw, stuck)
    return stuck.join(landed, "batch_id", "left").select(
        "log_id", "batch_id", "run_started_at",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.col("landed_symbols"), F.lit(0)).cast("bigint").alias("landed_symbols"),
    )


def recount_run_rows(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """The logged row count beside the true number of distinct landings per batch."""
    landed = raw.groupBy("batch_id").agg(F.count_distinct("id").alias("rows_landed"))
    rows_landed = F.coalesce(F.col("rows_landed"), F.lit(0)).cast("bigint")
    return runs.join(landed, "batch_id", "left").select(
        "log_id", "batch_id", F.col("rows_inserted").alias("rows_reported"), rows_landed.alias("rows_landed"),
        F.coalesce(F.col("rows_inserted").cast("bigint") != rows_landed, F.lit(True)).alias("differs"),
    )
