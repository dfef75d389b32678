"""Ready-to-run jobs over a warehouse root folder.

Each job takes ``(spark, root)``: it reads the tables stored under ``root``,
runs the operators and returns a DataFrame. ``as_of`` is the reporting date:
later bars count as future and are left out, so the caller always states it, as
well as the time ``now`` of a run. Jobs that change a table write its next state to a new folder
below the session's ``spark.checkpoint.dir`` and return the table as
written. Parameters can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import audit, ingest, metrics, quality, repair, reports, runs, splits, staging, tables
from pricewell.plans import load, replay, warehouse
from pricewell.session import run_folder
from pricewell.sources.tables import table_path
from pricewell.streaming import downloads as streams
from pricewell.sources.tables import Warehouse, write_table

UTC = dt.timezone.utc

EXTREME_MOVE_PCT = 40.0
SOURCE = "feed_a"


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def staged_prices(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Staged daily prices of the warehouse under ``root``."""
    wh = _wh(spark, root)
    return staging.stage_daily_prices(wh.bars_raw, wh.stocks, as_of)


def computed_metrics(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Trailing metrics of the staged prices under ``root``."""
    return metrics.stock_metrics(staged_prices(spark, root, as_of))


def _metrics_of_symbol(spark: SparkSession, root: str, symbol: str, as_of: dt.date) -> DataFrame:
    """Metrics of the stocks named ``symbol`` alone; the scan reads no other stock's bars."""
    wh = _wh(spark, root)
    spellings = [row.symbol for row in reports.stocks_named(wh.stocks, symbol).select("symbol").collect()]  # one stock
    bars = wh.bars_raw.where(F.col("symbol").isin(spellings))
    return metrics.stock_metrics(staging.stage_daily_prices(bars, wh.stocks, as_of))


def _write(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{run_folder(spark, job)}/{name}")


# ------------------------------------------------------------------ staging

def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed revision of each bar."""
    return staging.dedupe_latest(_wh(spark, root).bars_raw).select(*staging.RAW_COLUMNS)


def valid_bars(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Landed rows with present, positive, consistent prices and no future date."""
    return staging.valid_bars(_wh(spark, root).bars_raw, as_of)


def resolve_stock_ids(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows of active stocks with their stock_id."""
    wh = _wh(spark, root)
    return staging.resolve_stock_ids(wh.bars_raw, wh.stocks)


def stage_daily_prices(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Staged daily prices: the input of publishing and of every metric."""
    return staged_prices(spark, root, as_of).select(*staging.STAGED_COLUMNS)


def quarantine_rejected_bars(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Write and return the newest bars staging rejects, with the first reason."""
    wh = _wh(spark, root)
    rejected = staging.quarantine_rejected_bars(wh.bars_raw, wh.stocks, as_of)
    return _write(spark, "quarantine", "rejected_bars", rejected)


def hidden_good_revisions(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Bars whose newest revision is invalid while an older one was valid."""
    wh = _wh(spark, root)
    return staging.hidden_good_revisions(wh.bars_raw, wh.stocks, as_of)


# ------------------------------------------------------------------ metrics

def stock_metrics(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """All five trailing metrics per stock and trading day."""
    return computed_metrics(spark, root, as_of)


def daily_return(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Percent change of close against each stock's previous staged row."""
    return computed_metrics(spark, root, as_of).select("stock_id", "trade_date", "close", "daily_return")


def moving_avg_7d(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Mean close over the current and up to six previous staged rows."""
    return computed_metrics(spark, root, as_of).select("stock_id", "trade_date", "moving_avg_7d")


def moving_avg_30d(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Mean close over the current and up to 29 previous staged rows."""
    return computed_metrics(spark, root, as_of).select("stock_id", "trade_date", "moving_avg_30d")


def volatility_7d(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Sample standard deviation of the last up-to-seven rounded daily returns."""
    return computed_metrics(spark, root, as_of).select("stock_id", "trade_date", "volatility_7d")


def volume_avg_7d(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Mean staged volume over the current and up to six previous rows, as a whole number."""
    return computed_metrics(spark, root, as_of).select("stock_id", "trade_date", "volume_avg_7d")


def latest_per_stock(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Each stock's metrics row at its own newest staged date."""
    return metrics.latest_per_stock(computed_metrics(spark, root, as_of)).select(*metrics.METRIC_COLUMNS)


def extreme_moves_detail(spark: SparkSession, root: str, as_of: dt.date, pct: float = EXTREME_MOVE_PCT) -> DataFrame:
    """Metric rows behind the extreme-move warning, with both closes."""
    return metrics.extreme_moves_detail(staged_prices(spark, root, as_of), pct=pct)


def split_adjusted_metrics(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Stock splits, and all metrics on the closes and volumes adjusted for them."""
    return splits.split_adjusted_metrics(staged_prices(spark, root, as_of))


def crossover_trades(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Every trade of the chart's trend signal over all history, with its return."""
    return splits.crossover_trades(split_adjusted_metrics(spark, root, as_of))


def index_beta(spark: SparkSession, root: str, index: str, as_of: dt.date) -> DataFrame:
    """How strongly each active stock moves with the market index."""
    return splits.index_beta(split_adjusted_metrics(spark, root, as_of), _wh(spark, root).stocks, index)


# ------------------------------------------------------------------ reports

def stock_overview(spark: SparkSession, root: str, as_of: dt.date, sector: str | None = None) -> DataFrame:
    """Every active stock with its latest metrics (the dashboard list)."""
    return reports.stock_overview(_wh(spark, root).stocks, computed_metrics(spark, root, as_of), sector)


def stock_detail(spark: SparkSession, root: str, symbol: str, as_of: dt.date) -> DataFrame:
    """One stock's card by case-insensitive symbol, inactive stocks included."""
    return reports.stock_detail(_wh(spark, root).stocks, _metrics_of_symbol(spark, root, symbol, as_of), symbol)


def latest_snapshot(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Active stocks with metrics at their newest date, with that day's staged volume."""
    staged = staged_prices(spark, root, as_of)
    return reports.latest_snapshot(_wh(spark, root).stocks, metrics.stock_metrics(staged), staged)


def price_history(spark: SparkSession, root: str, as_of: dt.date, days: int = 90) -> DataFrame:
    """Metric history of every stock over the last ``days`` days, oldest first."""
    return reports.price_history(computed_metrics(spark, root, as_of), as_of, days)


def price_history_one_symbol(spark: SparkSession, root: str, symbol: str, as_of: dt.date, days: int = 90) -> DataFrame:
    """Metric history of one stock over the last ``days`` days, for its chart."""
    history = reports.price_history(_metrics_of_symbol(spark, root, symbol, as_of), as_of, days)
    return history.select("stock_id", "trade_date", *[c for c in history.columns if c not in ("stock_id", "trade_date")])


def search_stocks(spark: SparkSession, root: str, needle: str) -> DataFrame:
    """Active stocks whose symbol or company name contains the needle."""
    return reports.search_stocks(_wh(spark, root).stocks, needle)


def sort_stocks(spark: SparkSession, root: str, as_of: dt.date, by: str = "daily_return",
                order: str = "desc") -> DataFrame:
    """The stock overview ordered by one key, exposed as a rank."""
    return reports.sort_stocks(stock_overview(spark, root, as_of), by, order)


def top_movers(spark: SparkSession, root: str, as_of: dt.date, limit: int = 5) -> DataFrame:
    """Best and worst daily returns on the newest date of the metrics table."""
    return reports.top_movers(computed_metrics(spark, root, as_of), _wh(spark, root).stocks, limit)


def sector_summary(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per sector: active stocks with metrics and their mean latest return."""
    return reports.sector_summary(_wh(spark, root).stocks, computed_metrics(spark, root, as_of))


def sector_daily_returns(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per sector and trading day, the mean daily return of its active stocks."""
    return reports.sector_daily_returns(_wh(spark, root).stocks, computed_metrics(spark, root, as_of))


def sector_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct sectors of active stocks, for the dashboard filter."""
    return reports.sector_options(_wh(spark, root).stocks)


def freshness_report(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """One-row freshness status of the staged prices."""
    return reports.freshness_report(staged_prices(spark, root, as_of), as_of)


def stock_staleness(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per active stock, how far its newest staged bar lags ``as_of``."""
    return reports.stock_staleness(_wh(spark, root).stocks, staged_prices(spark, root, as_of), as_of)


def coverage_gaps(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per stock, trading days inside its staged history with no staged bar."""
    return reports.coverage_gaps(staged_prices(spark, root, as_of))


def watchlist_view(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Every user's watched stocks with latest metrics, newest addition first."""
    wh = _wh(spark, root)
    return reports.watchlist_view(wh.watch_entries, wh.stocks, computed_metrics(spark, root, as_of))


def watchlist_page_one_user(spark: SparkSession, root: str, user_id: int, as_of: dt.date) -> DataFrame:
    """One user's watchlist page: watched stocks with latest metrics, then those they can add."""
    wh = _wh(spark, root)
    own = wh.watch_entries.where(F.col("user_id") == F.lit(user_id)).select("stock_id")
    staged = staging.stage_daily_prices(wh.bars_raw, wh.stocks.join(own, "stock_id", "left_semi"), as_of)
    return reports.watchlist_page(wh.watch_entries, wh.stocks, metrics.stock_metrics(staged), user_id)


def watchlist_digest(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per user: watchlist size, mean latest return, best and worst stock."""
    return reports.watchlist_digest(watchlist_view(spark, root, as_of))


def watchlist_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For every user, the active stocks they do not watch yet."""
    wh = _wh(spark, root)
    return reports.watchlist_candidates(wh.app_users, wh.watch_entries, wh.stocks)


def stock_watch_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Stocks ranked by how many users watch them."""
    wh = _wh(spark, root)
    return reports.stock_watch_popularity(reports.unique_watch_entries(wh.watch_entries), wh.stocks)


def stocks_missing_history(spark: SparkSession, root: str) -> DataFrame:
    """Active stocks with no landed bars under their exact symbol."""
    wh = _wh(spark, root)
    return reports.stocks_missing_history(wh.stocks, wh.bars_raw)


def market_breadth(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per trading day, advancing, declining and unchanged active stocks."""
    return reports.market_breadth(_wh(spark, root).stocks, computed_metrics(spark, root, as_of))


def symbol_variants(spark: SparkSession, root: str) -> DataFrame:
    """Bars landed under a variant spelling of a stock's symbol."""
    wh = _wh(spark, root)
    return reports.symbol_variants(wh.bars_raw, wh.stocks)


def plan_repair_loads(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The date ranges to load again to fill the holes of every active stock's history."""
    wh = _wh(spark, root)
    return repair.plan_repair_loads(wh.bars_raw, wh.stocks, as_of)


def warehouse_counts(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Row counts of the stock, landing, price and metric tables, and the price date range."""
    wh = _wh(spark, root)
    staged = staged_prices(spark, root, as_of)
    return reports.warehouse_counts(wh.stocks, wh.bars_raw, staged, metrics.stock_metrics(staged))


# ------------------------------------------------------------------ quality

def _gate_inputs(spark: SparkSession, root: str, as_of: dt.date):
    wh = _wh(spark, root)
    staged = staged_prices(spark, root, as_of)
    return wh.bars_raw, wh.stocks, staged, metrics.stock_metrics(staged)


def _one_rule(df: DataFrame) -> DataFrame:
    return df.select("check_name", F.col("failed_records").cast("bigint"), "passed")


def warehouse_not_empty(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Rule: 1 when the staged prices have no rows."""
    return _one_rule(quality.warehouse_not_empty(staged_prices(spark, root, as_of)))


def metrics_not_empty(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Rule: 1 when the metrics have no rows."""
    return _one_rule(quality.metrics_not_empty(computed_metrics(spark, root, as_of)))


def no_duplicate_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rule: bar keys landed more than once."""
    return _one_rule(quality.no_duplicate_prices(_wh(spark, root).bars_raw))


def _newest(spark: SparkSession, root: str) -> DataFrame:
    return staging.dedupe_latest(_wh(spark, root).bars_raw)


def no_null_close(spark: SparkSession, root: str) -> DataFrame:
    """Rule: newest landed bars with a NULL close."""
    return _one_rule(quality.no_null_close(_newest(spark, root)))


def prices_positive(spark: SparkSession, root: str) -> DataFrame:
    """Rule: newest landed bars with a price at or below zero."""
    return _one_rule(quality.prices_positive(_newest(spark, root)))


def high_low_consistent(spark: SparkSession, root: str) -> DataFrame:
    """Rule: newest landed bars with open or close outside [low, high]."""
    return _one_rule(quality.high_low_consistent(_newest(spark, root)))


def no_future_dates(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Rule: newest landed bars dated after ``as_of``."""
    return _one_rule(quality.no_future_dates(_newest(spark, root), as_of))


def orphan_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rule: newest landed bars whose symbol is no stock's."""
    return _one_rule(quality.orphan_prices(_newest(spark, root), _wh(spark, root).stocks))


def extreme_daily_move(spark: SparkSession, root: str, as_of: dt.date, pct: float = EXTREME_MOVE_PCT) -> DataFrame:
    """Warning rule: metric rows whose absolute return exceeds ``pct``."""
    return _one_rule(quality.extreme_daily_move(computed_metrics(spark, root, as_of), pct))


def data_freshness_check(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Warning rule: 1 when the newest staged date is more than five days old."""
    return _one_rule(quality.data_freshness(staged_prices(spark, root, as_of), as_of))


def check_not_null(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """NULL counts of the declared not-null columns and the landing prices."""
    raw, stocks, staged, mets = _gate_inputs(spark, root, as_of)
    return quality.check_not_null({
        "bars_raw": (raw, ["symbol", "trade_date", "open", "high", "low", "close", "volume"]),
        "stocks": (stocks, ["stock_id", "symbol"]),
        "daily_prices": (staged, ["stock_id", "trade_date", "close"]),
        "stock_metrics": (mets, ["stock_id", "trade_date", "moving_avg_7d"]),
    })


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values of the checked unique columns."""
    wh = _wh(spark, root)
    return quality.check_unique([
        ("stocks", wh.stocks, "stock_id"), ("stocks", wh.stocks, "symbol"), ("listing_seed", wh.listing_seed, "symbol"),
    ])


def check_unique_combination(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Duplicated key combinations per table grain."""
    wh = _wh(spark, root)
    return quality.check_unique_combination([
        ("stock_metrics", computed_metrics(spark, root, as_of), ["stock_id", "trade_date"]),
        ("bars_raw", wh.bars_raw, ["symbol", "trade_date"]),
        ("watch_entries", wh.watch_entries, ["user_id", "stock_id"]),
    ])


def check_relationships(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Child keys without a parent, per relationship."""
    wh = _wh(spark, root)
    return quality.check_relationships([
        ("daily_prices.stock_id -> stocks.stock_id", staged_prices(spark, root, as_of), "stock_id", wh.stocks, "stock_id"),
        ("watch_entries.stock_id -> stocks.stock_id", wh.watch_entries, "stock_id", wh.stocks, "stock_id"),
        ("watch_entries.user_id -> app_users.user_id", wh.watch_entries, "user_id", wh.app_users, "user_id"),
        ("bars_raw.symbol -> stocks.symbol", wh.bars_raw, "symbol", wh.stocks, "symbol"),
    ])


def constraint_violations(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Declared-rule violations of the rows about to be published."""
    wh = _wh(spark, root)
    return quality.constraint_violations(staged_prices(spark, root, as_of), wh.stocks)


# --------------------------------------------------------------- run reports

def recent_runs(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The newest ingestion runs with their duration."""
    return runs.recent_runs(_wh(spark, root).ingestion_runs, limit)


def latest_quality_results(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Quality-log rows of the most recently checked batch, failed errors first."""
    return runs.latest_quality_results(_wh(spark, root).quality_results, limit)


def quality_tally(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Totals over the latest batch's shown quality results."""
    results = _wh(spark, root).quality_results
    return runs.quality_tally(runs.latest_quality_results(results, limit), results)


def latest_batch_id(spark: SparkSession, root: str) -> DataFrame:
    """Batch of the most recently started ingestion run."""
    return runs.latest_batch_id(_wh(spark, root).ingestion_runs)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each run beside the quality checks logged for its batch."""
    wh = _wh(spark, root)
    return runs.run_summary(wh.ingestion_runs, wh.quality_results)


def run_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: runs by status and the rows they reported."""
    return runs.run_status_daily(_wh(spark, root).ingestion_runs)


def stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that never finished, with what their batch landed."""
    wh = _wh(spark, root)
    return runs.stuck_runs(wh.ingestion_runs, wh.bars_raw)


def recount_run_rows(spark: SparkSession, root: str) -> DataFrame:
    """Logged row counts beside the true landed counts per batch."""
    wh = _wh(spark, root)
    return runs.recount_run_rows(wh.ingestion_runs, wh.bars_raw)


# ------------------------------------------------------------------- audits

def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Landings that arrived outside the incremental reload window."""
    return audit.late_corrections(_wh(spark, root).bars_raw)


def revision_stats_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per landed symbol: bars, landings, revised and changed bars."""
    return audit.revision_stats_by_symbol(_wh(spark, root).bars_raw)


def approx_return_quantiles(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile returns per sector."""
    return audit.approx_return_quantiles(computed_metrics(spark, root, as_of), _wh(spark, root).stocks)


def approx_distinct_symbols_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols and exact landings per trade date."""
    return audit.approx_distinct_symbols_daily(_wh(spark, root).bars_raw)


def latest_loaded_dates(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed trade date per exact symbol text."""
    return ingest.latest_loaded_dates(_wh(spark, root).bars_raw)


def active_symbol_map(spark: SparkSession, root: str) -> DataFrame:
    """Symbol to stock_id for active stocks."""
    return ingest.active_symbol_map(_wh(spark, root).stocks)


# ---------------------------------------------------------------- ingestion

def normalize_bars(spark: SparkSession, root: str, source: str = SOURCE) -> DataFrame:
    """Downloaded vendor text coerced into typed bars."""
    return ingest.normalize_bars(_wh(spark, root).bar_downloads, source)


def plan_ingestion_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each pending request's window and mode, or its error."""
    wh = _wh(spark, root)
    return ingest.plan_ingestion_windows(wh.load_requests, wh.bars_raw)


def resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each pending request's symbol list resolved against the stocks."""
    wh = _wh(spark, root)
    return ingest.resolve_symbols(wh.load_requests, wh.stocks)


def _plans(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    wh = _wh(spark, root)
    resolved = ingest.resolve_symbols(wh.load_requests, wh.stocks)
    planned = ingest.plan_windows(
        wh.load_requests.crossJoin(ingest.raw_is_empty(wh.bars_raw)), F.col("raw_empty")
    )
    return ingest.plans_with_symbols(planned, resolved), resolved


def scan_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """Download rows the planned requests asked for."""
    plans, resolved = _plans(spark, root)
    return ingest.scan_vendor_bars(_wh(spark, root).bar_downloads, plans, resolved)


def grade_ingestion_runs(spark: SparkSession, root: str, source: str = SOURCE) -> DataFrame:
    """Grade of each runnable request's download."""
    plans, resolved = _plans(spark, root)
    normalized = ingest.normalize_bars(_wh(spark, root).bar_downloads, source)
    graded = ingest.grade_ingestion_runs(plans, resolved, normalized)
    return graded.select(
        "request_id", "batch_id", "symbols_total", "symbols_ok", "symbols_failed", "rows", "status", "message"
    )


def log_ingestion_runs(spark: SparkSession, root: str, now: dt.datetime, source: str = SOURCE) -> DataFrame:
    """Append the graded pending runs to the run log and write it."""
    wh = _wh(spark, root)
    plans, resolved = _plans(spark, root)
    graded = ingest.grade_ingestion_runs(plans, resolved, ingest.normalize_bars(wh.bar_downloads, source))
    started = graded.join(wh.load_requests.select("request_id", F.col("requested_at").alias("run_started_at")), "request_id")
    log = tables.log_ingestion_runs(wh.ingestion_runs, started, now)
    return _write(spark, "run_log", "ingestion_runs", log)


def upsert_raw_prices(spark: SparkSession, root: str, now: dt.datetime, source: str = SOURCE) -> DataFrame:
    """Upsert the earliest pending download batch into the deduplicated landing table."""
    wh = _wh(spark, root)
    downloads = wh.bar_downloads
    first = downloads.agg(F.min_by("batch_id", F.struct("fetched_at", "batch_id")).alias("batch_id"))
    batch = ingest.normalize_bars(downloads.join(first, "batch_id", "left_semi"), source)
    target = staging.dedupe_latest(wh.bars_raw).select(*staging.RAW_COLUMNS)
    upserted = tables.upsert_raw_prices(target, batch, now, source, used_ids=wh.bars_raw)
    return _write(spark, "upsert_raw", "bars_raw", upserted)


# ------------------------------------------------------------- table changes

def _previous_cut(spark: SparkSession, root: str, cutoff: dt.datetime, as_of: dt.date) -> DataFrame:
    wh = _wh(spark, root)
    raw = wh.bars_raw.where(F.col("ingested_at") < F.lit(cutoff))
    return staging.stage_daily_prices(raw, wh.stocks, as_of)


def publish_daily_prices(spark: SparkSession, root: str, now: dt.datetime, as_of: dt.date,
                         previous_cutoff: dt.datetime, previous_now: dt.datetime) -> DataFrame:
    """Upsert today's staged prices into those published at ``previous_now`` from the landings before ``previous_cutoff``."""
    previous = tables.published_prices(_previous_cut(spark, root, previous_cutoff, previous_now.date()), previous_now)
    published = tables.publish_daily_prices(previous, staged_prices(spark, root, as_of), now)
    quality.require_no_negative_volume(published)
    return _write(spark, "publish_prices", "daily_prices", published)


def publish_stock_metrics(spark: SparkSession, root: str, now: dt.datetime, as_of: dt.date,
                          previous_cutoff: dt.datetime, previous_now: dt.datetime) -> DataFrame:
    """Upsert today's metrics into those published at ``previous_now`` from the landings before ``previous_cutoff``."""
    previous = tables.published_metrics(metrics.stock_metrics(_previous_cut(spark, root, previous_cutoff, previous_now.date())), previous_now)
    published = tables.publish_stock_metrics(previous, computed_metrics(spark, root, as_of), now)
    return _write(spark, "publish_metrics", "stock_metrics", published)


def seed_stocks(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    """Insert listings whose symbol is absent; write and return the stock table."""
    wh = _wh(spark, root)
    return _write(spark, "seed_stocks", "stocks", tables.seed_stocks(wh.stocks, wh.listing_seed, now))


def watchlist_add(spark: SparkSession, root: str) -> DataFrame:
    """Apply bulk add requests; write the watchlist and return each request's outcome."""
    wh = _wh(spark, root)
    next_watch, report = tables.watchlist_add(wh.watch_entries, wh.watch_requests, wh.stocks)
    folder = run_folder(spark, "watchlist_add")
    write_table(next_watch, f"{folder}/watch_entries")
    return write_table(report, f"{folder}/outcomes")


def watchlist_remove(spark: SparkSession, root: str) -> DataFrame:
    """Apply bulk remove requests; write the watchlist and return each request's outcome."""
    wh = _wh(spark, root)
    next_watch, report = tables.watchlist_remove(wh.watch_entries, wh.watch_requests, wh.stocks)
    folder = run_folder(spark, "watchlist_remove")
    write_table(next_watch, f"{folder}/watch_entries")
    return write_table(report, f"{folder}/outcomes")


def apply_watch_requests(spark: SparkSession, root: str, stocks: DataFrame | None = None) -> DataFrame:
    """Apply all watch requests in order; write and return the next watchlist."""
    wh = _wh(spark, root)
    next_watch, report = tables.apply_watch_requests(wh.watch_entries, wh.watch_requests, stocks if stocks is not None else wh.stocks)
    folder = run_folder(spark, "watch_requests")
    write_table(report, f"{folder}/outcomes")
    return write_table(next_watch, f"{folder}/watch_entries")


def apply_listing_and_watch_changes(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    """Seed new listings, then apply watch requests against the seeded stocks."""
    seeded = seed_stocks(spark, root, now)
    return apply_watch_requests(spark, root, stocks=seeded)


def cascade_delete_inactive(spark: SparkSession, root: str, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Delete inactive stocks with their watch entries, published prices and metrics.

    The published tables start as they were while every stock was active, so
    they hold rows of the stocks that go.
    """
    wh = _wh(spark, root)
    deleted = wh.stocks.where(~F.col("is_active")).select("stock_id")
    staged = staging.stage_daily_prices(wh.bars_raw, wh.stocks.withColumn("is_active", F.lit(True)), as_of)
    folder = run_folder(spark, "cascade_delete")
    write_table(wh.stocks.join(deleted, "stock_id", "left_anti"), f"{folder}/stocks")
    prices = tables.published_prices(staged, now)
    write_table(tables.cascade_delete(prices, deleted, "stock_id"), f"{folder}/daily_prices")
    write_table(tables.cascade_delete(metrics.stock_metrics(staged), deleted, "stock_id"), f"{folder}/stock_metrics")
    remaining = tables.cascade_delete(wh.watch_entries, deleted, "stock_id").select(*tables.WATCH_COLUMNS)
    return write_table(remaining, f"{folder}/watch_entries")


# --------------------------------------------------------------- pipelines

def replay_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Published daily prices after replaying every landed batch in order."""
    wh = _wh(spark, root)
    return replay.replay_load_history(wh.bars_raw, wh.stocks)


def quality_gate_run(spark: SparkSession, root: str, as_of: dt.date, now: dt.datetime, batch_id: str | None = None,
                     fail_on_error: bool = False) -> DataFrame:
    """Run the ten rules, append them to the quality log and return them.

    With ``fail_on_error`` the run raises after logging when an ERROR rule
    failed, as the nightly pipeline does.
    """
    raw, stocks, staged, mets = _gate_inputs(spark, root, as_of)
    return warehouse.run_quality_gate(
        raw, stocks, staged, mets, _wh(spark, root).quality_results, as_of, batch_id, now,
        run_folder(spark, "quality_gate"), EXTREME_MOVE_PCT, fail_on_error,
    )


def manual_quality_gate(spark: SparkSession, root: str, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Run the gate by hand for the latest run's batch; returns all results now logged for that batch.

    Failed ERROR rules are reported as a warning once the results are logged.
    """
    raw, stocks, staged, mets = _gate_inputs(spark, root, as_of)
    wh = _wh(spark, root)
    batch_id = runs.latest_batch_id(wh.ingestion_runs).first()["batch_id"]
    out = run_folder(spark, "manual_gate")
    results = warehouse.run_quality_gate(raw, stocks, staged, mets, wh.quality_results, as_of, batch_id, now, out, EXTREME_MOVE_PCT, fail_on_error=False)
    failed = quality.failed_error_rules(results)
    if failed:
        logging.getLogger(__name__).warning("quality gate of batch %s failed: %s", batch_id, ", ".join(failed))
    return runs.results_of_batch(spark.read.parquet(f"{out}/quality_results"), wh.quality_results, batch_id)


def log_quality_results(spark: SparkSession, root: str, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """The quality log after one gate run with no batch is appended."""
    raw, stocks, staged, mets = _gate_inputs(spark, root, as_of)
    out = run_folder(spark, "quality_log")
    warehouse.run_quality_gate(raw, stocks, staged, mets, _wh(spark, root).quality_results, as_of, None, now,
                               out, EXTREME_MOVE_PCT, fail_on_error=False)
    return spark.read.parquet(f"{out}/quality_results")


def publish_warehouse(spark: SparkSession, root: str, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Nightly transform: stage, check constraints, publish prices and metrics, run schema tests."""
    wh = _wh(spark, root)
    return warehouse.publish_warehouse(wh.bars_raw, wh.stocks, as_of, now, run_folder(spark, "publish_warehouse"))


def daily_incremental_load(spark: SparkSession, root: str, now: dt.datetime, source: str = SOURCE) -> DataFrame:
    """Run every pending ingestion request end to end; returns one row per request."""
    wh = _wh(spark, root)
    return load.daily_incremental_load(
        wh.load_requests, wh.bar_downloads, wh.bars_raw, wh.stocks, wh.ingestion_runs, wh.quality_results,
        run_folder(spark, "daily_load"), now, source,
    )


def gate_per_request(spark: SparkSession, root: str, now: dt.datetime, source: str = SOURCE) -> DataFrame:
    """The quality gate after each pending request, on the landing state that it leaves."""
    wh = _wh(spark, root)
    results = load.gate_per_request(wh.load_requests, wh.bar_downloads, wh.bars_raw, wh.stocks, wh.quality_results,
                                    run_folder(spark, "gate_per_request"), now, source)
    return results.select("request_id", "check_name", "batch_id", "check_target", "severity", "failed_records", "passed")


def published_metrics_after_load(spark: SparkSession, root: str, now: dt.datetime, source: str = SOURCE) -> DataFrame:
    """The metrics table that the pending requests leave, days that turned invalid included."""
    wh = _wh(spark, root)
    published = load.published_metrics_after_load(wh.load_requests, wh.bar_downloads, wh.bars_raw, wh.stocks,
                                                  run_folder(spark, "published_metrics"), now, source)
    return published.select("stock_id", "trade_date", *tables.METRIC_VALUES)


def initial_backfill(spark: SparkSession, root: str, now: dt.datetime, source: str = SOURCE) -> DataFrame:
    """First load into an empty landing table; returns the landed bars."""
    wh = _wh(spark, root)
    empty_log = wh.ingestion_runs.limit(0)
    landed = load.initial_backfill(wh.load_requests, wh.bar_downloads, wh.stocks, empty_log,
                                   run_folder(spark, "initial_backfill"), now, source)
    return landed.select("symbol", "trade_date", *tables.OHLCV, "batch_id")


def load_impact_report(spark: SparkSession, root: str, as_of: dt.date, source: str = SOURCE) -> DataFrame:
    """What the pending downloads change in the stock metrics; only stocks they touch are computed."""
    wh = _wh(spark, root)
    normalized = ingest.normalize_bars(wh.bar_downloads, source)
    touched = wh.bars_raw.join(normalized.select("symbol").distinct(), "symbol", "left_semi")
    before = metrics.stock_metrics(staging.stage_daily_prices(touched, wh.stocks, as_of))
    state = streams.apply_downloads(touched, wh.bar_downloads, source)
    return repair.metrics_difference(before, streams.refresh_touched_metrics(state, wh.stocks, normalized, as_of))


def incremental_metrics_refresh(spark: SparkSession, root: str, as_of: dt.date, source: str = SOURCE) -> DataFrame:
    """Recompute metrics only for the stocks the pending downloads touch.

    Only bars of touched symbols are read into the computation, and only
    the touched stocks' rows are written: they replace those stocks' rows in
    the published table, and no other stock's rows are computed or rewritten.
    """
    wh = _wh(spark, root)
    normalized = ingest.normalize_bars(wh.bar_downloads, source)
    touched = wh.bars_raw.join(normalized.select("symbol").distinct(), "symbol", "left_semi").select(*wh.bars_raw.columns)
    state = streams.apply_downloads(touched, wh.bar_downloads, source)
    refreshed = streams.refresh_touched_metrics(state, wh.stocks, normalized, as_of)
    fresh = write_table(refreshed, f"{run_folder(spark, 'metrics_refresh')}/stock_metrics")
    return fresh.select(
        "stock_id", "trade_date", "close", "daily_return", "moving_avg_7d", "moving_avg_30d",
        "volatility_7d", "volume_avg_7d",
    )


def stream_ingest_downloads(spark: SparkSession, root: str, as_of: dt.date, now: dt.datetime,
                            source: str = SOURCE) -> DataFrame:
    """Stream the download rows into the landing table; returns the final landing state."""
    wh = _wh(spark, root)
    return streams.stream_ingest_downloads(
        spark, table_path(root, "bar_downloads"), wh.bars_raw, wh.stocks,
        run_folder(spark, "stream_ingest"), as_of, now, source,
    )


def streaming_latest_quotes(spark: SparkSession, root: str, source: str = SOURCE) -> DataFrame:
    """Newest bar per symbol maintained from the download stream."""
    return streams.streaming_latest_quotes(spark, table_path(root, "bar_downloads"), run_folder(spark, "latest_quotes"), source)


def streaming_batch_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Running per-batch row counts from the download stream."""
    return streams.streaming_batch_monitor(spark, table_path(root, "bar_downloads"), run_folder(spark, "batch_monitor"))
