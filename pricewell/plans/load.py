"""Running pending ingestion requests end to end.

Requests are processed in ``requested_at`` order, then ``request_id``. Their
outcome only depends on that order in three ways, and each is computed for
all requests at once instead of one Spark job per request:

* Planning depends on whether the landing table is empty, which can only
  change once: the first request that lands a row makes it non-empty.
* The landing table after all requests keeps, per bar key, the row of the
  latest request that loaded the key (within a request the row fetched last).
* Publishing and the quality gate look at the landing table as each request
  leaves it. These states are kept as intervals over the requests (see
  ``plans.versions``), not as one copy per request.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import utc_date
from pricewell.schemas import BARS_RAW
from pricewell.operators import ingest, quality, staging, tables
from pricewell.operators.ingest import grade_ingestion_runs, normalize_bars, plan_windows, plans_with_symbols
from pricewell.plans import versions
from pricewell.session import materialize
from pricewell.sources.tables import write_table

EMPTY_TABLE = "table"
FIRST_IMPLICIT = "first_implicit"


def request_order() -> Column:
    return F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("key"))


@dataclass
class LoadOutcome:
    """Everything one sequence of requests produces."""

    summary: DataFrame      # one row per request: plan, counts, status, message
    landed: DataFrame       # normalised rows each runnable request loads
    raw: DataFrame          # next state of the deduplicated landing table
    newest: DataFrame       # the deduplicated landing table before the first request


def _first(requests: DataFrame, cond: Column) -> DataFrame:
    return requests.where(cond).agg(F.min(request_order()).alias("_first"))


def plan_in_order(requests: DataFrame, resolved: DataFrame, normalized: DataFrame, raw: DataFrame,
                  emptiness: str = EMPTY_TABLE) -> DataFrame:
    """Plan every request as if run one after another.

    With ``EMPTY_TABLE`` the landing table is empty for the requests up to
    and including the first one that lands a row, when it starts empty.
    With ``FIRST_IMPLICIT`` the table is treated as empty up to and
    including the first request that gives no dates.
    """
    order = request_order()
    if emptiness == FIRST_IMPLICIT:
        implicit = ingest.is_blank("start_text") & ingest.is_blank("end_text")
        cut = _first(requests, implicit)
        flagged = requests.crossJoin(cut).withColumn(
            "_empty", F.coalesce(order <= F.col("_first"), F.lit(True))
        )
    elif ingest.raw_is_empty(raw).first()["raw_empty"]:
        as_empty = plans_with_symbols(plan_windows(requests, F.lit(True)), resolved)
        loads = ingest.scan_requests(normalized, as_empty, resolved).select("request_id").distinct()
        first_loader = _first(requests.join(loads, "request_id", "left_semi"), F.lit(True))
        flagged = requests.crossJoin(first_loader).withColumn(
            "_empty", F.coalesce(order <= F.col("_first"), F.lit(True))
        )
    else:
        flagged = requests.withColumn("_empty", F.lit(False))
    planned = plan_windows(flagged, F.col("_empty"))
    return plans_with_symbols(planned, resolved)


def run_requests(requests: DataFrame, downloads: DataFrame, raw: DataFrame, stocks: DataFrame,
                 emptiness: str = EMPTY_TABLE, source: str = "feed_a") -> LoadOutcome:
    """Plan, normalise, land and grade every request, in request order."""
    resolved = materialize(ingest.resolve_symbols(requests, stocks))
    normalized = materialize(normalize_bars(downloads, source))
    plans = materialize(plan_in_order(requests, resolved, normalized, raw, emptiness))
    graded = materialize(grade_ingestion_runs(plans, resolved, normalized))
    landed = materialize(ingest.scan_requests(normalized, plans, resolved).join(
        requests.select("request_id", "requested_at"), "request_id"
    ))
    keys = landed.groupBy("request_id").agg(F.count_distinct("symbol", "trade_date").alias("rows_inserted"))

    newest = materialize(staging.dedupe_latest(raw).select(*staging.RAW_COLUMNS))
    next_raw = tables.upsert_raw_prices(
        newest, landed, "requested_at", source,
        order=[F.col("requested_at").desc(), F.col("request_id").desc(), F.col("fetched_at").desc()],
        used_ids=raw,
    )

    problem = F.col("problem")
    zero = F.lit(0).cast("int")
    summary = (
        plans.join(graded.drop("batch_id", "mode", "window_start", "window_end"), "request_id", "left")
        .join(keys, "request_id", "left")
        .select(
            "request_id", "batch_id",
            F.when(problem.isNull(), F.col("mode")).alias("mode"),
            F.when(problem.isNull(), F.col("window_start")).alias("window_start"),
            F.when(problem.isNull(), F.col("window_end")).alias("window_end"),
            F.when(problem.isNull(), F.col("symbols_total")).otherwise(zero).alias("symbols_total"),
            F.when(problem.isNull(), F.col("symbols_ok")).otherwise(zero).alias("symbols_ok"),
            F.when(problem.isNull(), F.col("symbols_failed")).otherwise(zero).alias("symbols_failed"),
            F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
            F.when(problem.isNull(), F.col("status")).otherwise(F.lit("FAILED")).alias("status"),
            F.coalesce(problem, F.col("message")).alias("message"),
        )
    )
    return LoadOutcome(summary=summary, landed=landed, raw=next_raw, newest=newest)


@dataclass
class LoadedStates:
    """What each publishing request of a load sees and leaves."""

    runs: DataFrame         # one row per request that did not fail, with its ``run`` and the counts of its state
    bars: DataFrame         # bar states, see ``versions.bar_versions``
    metrics: DataFrame      # metric states, see ``versions.metric_versions``


def states_after_requests(outcome: LoadOutcome, summary: DataFrame, requests: DataFrame, stocks: DataFrame,
                          extreme_pct: float = 40.0) -> LoadedStates:
    """The landing table and metrics after each request whose status is not FAILED.

    A request that failed keeps what it landed, so the next request sees it.
    """
    graded = requests.join(summary.select("request_id", F.col("batch_id").alias("_batch"), (F.col("status") != "FAILED").alias("publishes")), "request_id")
    numbered = materialize(versions.numbered_runs(graded, request_order()).select(
        "request_id", F.col("_batch").alias("batch_id"), utc_date("requested_at").alias("as_of"), "publishes", "run"))
    runs = numbered.where("publishes").drop("publishes")
    landed = outcome.landed.withColumn("at", request_order()).join(numbered.select("request_id", "run"), "request_id")
    bars = materialize(versions.bar_versions(outcome.newest, landed, runs, stocks))
    states = materialize(versions.metric_versions(bars))
    extreme = states.where(F.abs("daily_return") > F.lit(extreme_pct).cast("decimal(10,4)")).select(
        F.lit("extreme_daily_move").alias("name"), F.col("since").alias("start"), F.col("until").alias("end"))
    counts = versions.running_counts(versions.state_counts(runs, bars), extreme, ("extreme_daily_move",))
    return LoadedStates(materialize(counts), bars, states)


def publishing_runs(runs: DataFrame, refused: DataFrame) -> DataFrame:
    """Per run the newest run up to it whose publish was not refused."""
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allowed = runs.join(refused.select("request_id", F.lit(True).alias("_refused")), "request_id", "left")
    return allowed.select("run", F.max(F.when(F.col("_refused").isNull(), F.col("run"))).over(upto).alias("last"))


def run_log_rows(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Summary rows shaped for the run log; a rejected request gets a batch id from its request id."""
    return summary.join(requests.select("request_id", "requested_at"), "request_id").select(
        "request_id",
        F.coalesce(F.col("batch_id"), F.concat(F.lit("rejected:"), F.col("request_id"))).alias("batch_id"),
        F.col("requested_at").alias("run_started_at"),
        "symbols_total", "symbols_ok", "symbols_failed", "rows_inserted", "status", "message",
    )


def log_runs(run_log: DataFrame, summary: DataFrame, requests: DataFrame, out: str, now: dt.datetime) -> DataFrame:
    """Open one RUNNING row per request, write it, then close the rows and write again."""
    rows = materialize(tables.new_runs(run_log, run_log_rows(summary, requests)))
    opened = write_table(tables.open_runs(run_log, rows), f"{out}/ingestion_runs_open")
    return write_table(tables.close_runs(opened, rows, now), f"{out}/ingestion_runs")


def daily_incremental_load(requests: DataFrame, downloads: DataFrame, raw: DataFrame, stocks: DataFrame,
                           run_log: DataFrame, quality_log: DataFrame, out: str, now: dt.datetime,
                           source: str = "feed_a") -> DataFrame:
    """Run every pending request end to end and write the tables it changes.

    Writes, each to a new folder under ``out``: the per-request summary, the
    landing table, the run log (opened, then closed), the quality log with
    one gate run per request that did not fail, on the state that request
    left, and ``refused_publishes``. A request whose staged prices hold a
    negative volume publishes nothing; its row there gives the reason and the
    number of such prices. ``daily_prices`` and ``stock_metrics`` hold what
    the other requests published, and are absent if there is none. Returns
    the per-request summary.
    """
    outcome = run_requests(requests, downloads, raw, stocks, EMPTY_TABLE, source)
    summary = write_table(outcome.summary, f"{out}/summary")
    write_table(outcome.raw, f"{out}/bars_raw")
    log_runs(run_log, summary, requests, out, now)

    states = states_after_requests(outcome, summary, requests, stocks)
    write_table(tables.log_quality_runs(quality_log, quality.rules_per_run(states.runs), now), f"{out}/quality_results")
    refused = write_table(
        states.runs.where("negative_volumes > 0").select(
            "request_id", "batch_id", F.lit("volume_nonnegative").alias("reason"), F.col("negative_volumes").alias("staged_rows")),
        f"{out}/refused_publishes",
    )
    publishing = materialize(publishing_runs(states.runs, refused))
    if publishing.where("last is not null").isEmpty():
        return summary
    prices = versions.last_published(
        states.bars.where("staged_from is not null").withColumn("volume", F.coalesce("volume", F.lit(0).cast("bigint"))), "staged_from", publishing)
    write_table(tables.published_prices(prices, now), f"{out}/daily_prices")
    write_table(tables.published_metrics(versions.last_published(states.metrics, "since", publishing), now), f"{out}/stock_metrics")
    return summary


def gate_per_request(requests: DataFrame, downloads: DataFrame, raw: DataFrame, stocks: DataFrame,
                     quality_log: DataFrame, out: str, now: dt.datetime, source: str = "feed_a") -> DataFrame:
    """The ten gate rules on the state that each request of the daily load leaves.

    A fault is charged to every batch that leaves it in place, never to an earlier one. The
    results are appended to the quality log under each request's batch, below ``out``.
    """
    outcome = run_requests(requests, downloads, raw, stocks, EMPTY_TABLE, source)
    states = states_after_requests(outcome, materialize(outcome.summary), requests, stocks)
    results = write_table(quality.rules_per_run(states.runs), f"{out}/gate_results")
    write_table(tables.log_quality_runs(quality_log, results, now), f"{out}/quality_results")
    return results


def published_metrics_after_load(requests: DataFrame, downloads: DataFrame, raw: DataFrame, stocks: DataFrame,
                                 out: str, now: dt.datetime, source: str = "feed_a") -> DataFrame:
    """The metrics table after every request of the daily load has published its state.

    Negative volumes count as missing, so no publish is refused. A day whose
    newest bar turned invalid keeps the metrics it was last published with. The
    table is written below ``out``.
    """
    outcome = run_requests(requests, downloads, raw, stocks, EMPTY_TABLE, source)
    volume = F.when(F.col("volume") >= 0, F.col("volume"))
    outcome = replace(outcome, landed=outcome.landed.withColumn("volume", volume), newest=outcome.newest.withColumn("volume", volume))
    states = states_after_requests(outcome, materialize(outcome.summary), requests, stocks)
    published = versions.last_published(states.metrics, "since", states.runs.select("run", F.col("run").alias("last")))
    return write_table(tables.published_metrics(published, now), f"{out}/stock_metrics")


def initial_backfill(requests: DataFrame, downloads: DataFrame, stocks: DataFrame, run_log: DataFrame,
                     out: str, now: dt.datetime, source: str = "feed_a") -> DataFrame:
    """First load into an empty landing table, then every later request in order.

    The first request without dates is a 365-day backfill; later requests
    see a non-empty table. Creates the landing table and logs each run;
    returns the landed table.
    """
    empty = downloads.sparkSession.createDataFrame([], BARS_RAW)
    outcome = run_requests(requests, downloads, empty, stocks, FIRST_IMPLICIT, source)
    landed = write_table(outcome.raw, f"{out}/bars_raw")
    log_runs(run_log, outcome.summary, requests, out, now)
    return landed
