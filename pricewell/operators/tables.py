"""Changes to warehouse tables, each computed as the table's next state.

Parquet tables have no MERGE, so an upsert is a join that yields the whole
next state, written to a new folder by the caller. Every change here is
idempotent except appending to a log, which by design adds rows each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import ascii_upper, strip_ws, ts_lit
from pricewell.functions.ordering import find_hot_keys, with_previous

RAW_KEY = ["symbol", "trade_date"]
PRICE_KEY = ["stock_id", "trade_date"]
OHLCV = ["open", "high", "low", "close", "volume"]
MESSAGE_LIMIT = 2000


# --------------------------------------------------------------- numbering

def next_ids(df: DataFrame, existing: DataFrame, id_col: str, group: str, order: list[str], out: str) -> DataFrame:
    """Number new rows from ``max(existing.id_col) + 1`` upward, in (group, order) order.

    Rows are counted per group, the groups' counts are turned into offsets
    (one row per group, so that step is small), and each row adds its
    position inside its group. A group is numbered by one task.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(group).orderBy(*order)
    numbered = df.join(offsets, group, "inner").withColumn("_pos", F.row_number().over(within))
    return (
        numbered.crossJoin(base)
        .withColumn(out, (F.col("_base") + F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_base", "_off", "_pos")
    )


# ---------------------------------------------------------------- landing

def latest_per_key(batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_raw_prices(target: DataFrame, batch: DataFrame, now: dt.datetime | str, source: str = "feed_a",
                      order: list[Column] | None = None, used_ids: DataFrame | None = None) -> DataFrame:
    """Upsert normalised rows into the deduplicated landing table.

    A key in both takes the incoming OHLCV (a NULL overwrites a value),
    ``ingested_at = now`` and the incoming batch id, and keeps its ``id``
    and ``source``. A new key is inserted with ``source`` and a new id.
    Per key the incoming row first in ``order`` wins (default: fetched
    last). ``now`` is a timestamp or the name of a column of ``batch``
    holding each row's landing time. New ids start above every id in
    ``used_ids`` (default: the target), e.g. the whole landing history.
    Applying a batch twice equals applying it once; an empty batch changes
    nothing.
    """
    stamp = ts_lit(now) if isinstance(now, dt.datetime) else F.col(now)
    order = order or [F.col("fetched_at").desc()]
    incoming = latest_per_key(
        batch.withColumn("_new_at", stamp), RAW_KEY, [*order, *[F.col(c).desc_nulls_last() for c in OHLCV]]
    ).select(*RAW_KEY, *[F.col(c).alias(f"_new_{c}") for c in OHLCV], F.col("batch_id").alias("_new_batch"), "_new_at")
    joined = target.join(incoming, RAW_KEY, "full_outer")
    matched = F.col("_new_batch").isNotNull()
    state = joined.select(
        "id", *RAW_KEY,
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in OHLCV],
        F.when(F.col("source").isNull(), F.lit(source)).otherwise(F.col("source")).alias("source"),
        F.when(matched, F.col("_new_at")).otherwise(F.col("ingested_at")).alias("ingested_at"),
        F.when(matched, F.col("_new_batch")).otherwise(F.col("batch_id")).alias("batch_id"),
    )
    kept = state.where(F.col("id").isNotNull())
    taken = used_ids if used_ids is not None else target
    fresh = next_ids(state.where(F.col("id").isNull()).drop("id"), taken, "id", "symbol", ["trade_date"], "id")
    return kept.unionByName(fresh.select(*kept.columns))


# ---------------------------------------------------------------- publish

def upsert_by_key(target: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """New rows replace target rows with the same key; nothing is ever deleted."""
    return new.unionByName(target.join(new.select(*keys), keys, "left_anti"))


def published_prices(staged: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged prices as rows of the published table, loaded at ``now``."""
    return staged.select(*PRICE_KEY, *OHLCV, ts_lit(now).alias("loaded_at"))


def published_metrics(metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """Metric rows as rows of the published table, computed at ``now``."""
    return metrics.select(*PRICE_KEY, *METRIC_VALUES, ts_lit(now).alias("computed_at"))


def publish_daily_prices(target: DataFrame, staged: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert staged prices into the published table, refreshing ``loaded_at``."""
    new = published_prices(staged, now)
    return upsert_by_key(target.select(*new.columns), new, PRICE_KEY)


METRIC_VALUES = ["close", "daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_7d", "volume_avg_7d"]


def publish_stock_metrics(target: DataFrame, metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert metrics into the published table, refreshing ``computed_at``."""
    new = published_metrics(metrics, now)
    return upsert_by_key(target.select(*new.columns), new, PRICE_KEY)


# ------------------------------------------------------------------ stocks

def seed_stocks(stocks: DataFrame, seed: DataFrame, now: dt.datetime, default_exchange: str = "NSE") -> DataFrame:
    """Insert listings whose exact symbol is absent; existing rows and earlier listings win.

    New stocks are numbered from the greatest existing ``stock_id`` upward
    in symbol order, active, with the default exchange when none is given.
    """
    first = latest_per_key(seed, ["symbol"], [F.col("seed_pos").asc()])
    new = first.join(stocks.select("symbol"), "symbol", "left_anti")
    numbered = next_ids(new.withColumn("_all", F.lit(0)), stocks, "stock_id", "_all", ["symbol"], "stock_id")
    rows = numbered.select(
        "stock_id", "symbol", "company_name", "sector",
        F.coalesce(F.col("exchange"), F.lit(default_exchange)).alias("exchange"),
        F.lit(True).alias("is_active"), ts_lit(now).alias("created_at"),
    )
    return stocks.unionByName(rows)


def cascade_delete(child: DataFrame, deleted_parents: DataFrame, key: str) -> DataFrame:
    """Child rows whose parent key was not deleted; rows of other parents are untouched."""
    return child.join(deleted_parents.select(key).distinct(), key, "left_anti")


# ---------------------------------------------------------------- run log

RUN_COLUMNS = [
    "log_id", "batch_id", "run_started_at", "run_ended_at", "symbols_total", "symbols_ok",
    "symbols_failed", "rows_inserted", "status", "message",
]


def new_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of ``runs`` whose batch is not logged yet, each with a ``log_id`` of its own.

    ``runs`` has one row per request, with ``request_id``, ``batch_id`` and
    ``run_started_at``. Requests that share a batch are runs of their own.
    """
    new = runs.join(log.select("batch_id").distinct(), "batch_id", "left_anti")
    return next_ids(new.withColumn("_all", F.lit(0)), log, "log_id", "_all", ["run_started_at", "request_id"], "log_id").drop("_all")


def open_runs(log: DataFrame, new: DataFrame) -> DataFrame:
    """Append a RUNNING row with zero counts for each of the ``new_runs``."""
    zero = F.lit(0).cast("int")
    opened = new.select(
        "log_id", "batch_id", "run_started_at", F.lit(None).cast("timestamp").alias("run_ended_at"),
        zero.alias("symbols_total"), zero.alias("symbols_ok"), zero.alias("symbols_failed"),
        zero.alias("rows_inserted"), F.lit("RUNNING").alias("status"), F.lit(None).cast("string").alias("message"),
    )
    return log.select(*RUN_COLUMNS).unionByName(opened)


def close_runs(log: DataFrame, results: DataFrame, now: dt.datetime) -> DataFrame:
    """Close the RUNNING rows of ``results`` with end time, counts, status and message.

    ``results`` has ``log_id``, ``symbols_total``, ``symbols_ok``,
    ``symbols_failed``, ``rows_inserted``, ``status`` and ``message``. Rows
    of finished runs are never changed. The message keeps its first 2000
    characters.
    """
    counts = ("symbols_total", "symbols_ok", "symbols_failed", "rows_inserted")
    finished = results.select("log_id", F.struct(
        ts_lit(now).alias("run_ended_at"), *[F.col(c).cast("int").alias(c) for c in counts], "status",
        F.substring("message", 1, MESSAGE_LIMIT).alias("message")).alias("_end"))
    closing = (F.col("status") == "RUNNING") & F.col("_end").isNotNull()
    return log.join(finished, "log_id", "left").select("log_id", "batch_id", "run_started_at", *[
        F.when(closing, F.col(f"_end.{c}")).otherwise(F.col(c)).alias(c) for c in RUN_COLUMNS[3:]])


def log_ingestion_runs(log: DataFrame, graded: DataFrame, now: dt.datetime) -> DataFrame:
    """Open then close one run-log row per graded request whose batch is not logged yet."""
    new = new_runs(log, graded.withColumnRenamed("rows", "rows_inserted"))
    return close_runs(open_runs(log, new), new, now)


# ------------------------------------------------------------ quality log

QUALITY_COLUMNS = [
    "check_id", "batch_id", "check_name", "check_target", "failed_records", "severity", "passed", "details", "checked_at",
]


def quality_details(name: str = "check_name", failed: str = "failed_records", target: str = "check_target") -> Column:
    return F.concat(F.col(name), F.lit(": "), F.col(failed).cast("string"), F.lit(" failing record(s) in "), F.col(target))


def log_quality_results(log: DataFrame, results: DataFrame, batch_id: str | None, now: dt.datetime) -> DataFrame:
    """Append one row per executed check; running it twice appends twice.

    ``results`` has ``rule_order``, ``check_name``, ``check_target``,
    ``failed_records``, ``severity`` and ``passed``. Details are cut to
    2000 characters.
    """
    rows = results.withColumn("_all", F.lit(0))
    numbered = next_ids(rows, log, "check_id", "_all", ["rule_order"], "check_id")
    new = numbered.select(
        "check_id", F.lit(batch_id).cast("string").alias("batch_id"), "check_name", "check_target",
        F.col("failed_records").cast("int").alias("failed_records"), "severity", "passed",
        F.substring(quality_details(), 1, MESSAGE_LIMIT).alias("details"), ts_lit(now).alias("checked_at"),
    )
    return log.select(*QUALITY_COLUMNS).unionByName(new)


def log_quality_runs(log: DataFrame, results: DataFrame, now: dt.datetime) -> DataFrame:
    """Append the gate results of several runs, which carry their ``request_id`` and ``batch_id``."""
    rows = results.withColumn("_all", F.lit(0))
    numbered = next_ids(rows, log, "check_id", "_all", ["request_id", "rule_order"], "check_id")
    new = numbered.select(
        "check_id", "batch_id", "check_name", "check_target",
        F.col("failed_records").cast("int").alias("failed_records"), "severity", "passed",
        F.substring(quality_details(), 1, MESSAGE_LIMIT).alias("details"), ts_lit(now).alias("checked_at"),
    )
    return log.select(*QUALITY_COLUMNS).unionByName(new)


# --------------------------------------------------------------- watchlist

WATCH_COLUMNS = ["user_id", "stock_id", "added_on"]


def resolve_watch_symbols(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Attach the stock a request names: white space stripped, ASCII case ignored.

    Inactive stocks match too; an empty or unknown symbol gets a NULL stock_id.
    """
    by_symbol = stocks.groupBy(ascii_upper("symbol").alias("_sym")).agg(F.min("stock_id").alias("stock_id"))
    keyed = requests.withColumn("_sym", ascii_upper(strip_ws("symbol_text")))
    return keyed.join(by_symbol, "_sym", "left").drop("_sym").withColumn(
        "action", F.lower(strip_ws("action"))
    )


def watch_history(watch: DataFrame, requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Known requests with the pair's state just before each of them.

    The state of a pair only depends on that pair's previous request, so
    the sequence is replayed per (user_id, stock_id) at once instead of one
    request at a time; a pair with a huge number of requests is split
    across tasks.
    """
    entries = watch.dropDuplicates(["user_id", "stock_id"]).select(*WATCH_COLUMNS)
    known = resolve_watch_symbols(requests, stocks).where(
        F.col("stock_id").isNotNull() & F.col("action").isin("add", "remove")
    )
    flagged = known.join(entries.withColumn("_initial", F.lit(True)).drop("added_on"), ["user_id", "stock_id"], "left")
    pair = ["user_id", "stock_id"]
    flagged = with_previous(flagged, pair, ["request_seq"], ["action"], find_hot_keys(known, pair))
    prev = F.col("prev_action")
    before = F.when(prev.isNull(), F.coalesce(F.col("_initial"), F.lit(False))).otherwise(prev == "add")
    return flagged.withColumn("present_before", before).drop("_initial", "prev_action")


def apply_watch_requests(watch: DataFrame, requests: DataFrame, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add and remove requests in ``request_seq`` order.

    Returns (next watchlist, per-request outcome). An add inserts the pair
    with ``added_on = requested_at`` when absent and keeps an existing
    ``added_on``; a remove deletes the pair when present. Unknown or empty
    symbols change nothing.
    """
    entries = watch.dropDuplicates(["user_id", "stock_id"]).select(*WATCH_COLUMNS)
    history = watch_history(watch, requests, stocks)
    is_add = F.col("action") == "add"
    outcome = (
        F.when(is_add & F.col("present_before"), "already_present")
        .when(is_add, "added")
        .when(F.col("present_before"), "removed")
        .otherwise("not_found")
    )
    events = history.withColumn("outcome", outcome)
    final = events.groupBy("user_id", "stock_id").agg(
        F.max_by("action", "request_seq").alias("_last"),
        F.max_by(F.when(F.col("outcome") == "added", F.col("requested_at")), F.when(F.col("outcome") == "added", F.col("request_seq"))).alias("_inserted_on"),
    )
    touched = entries.join(final, ["user_id", "stock_id"], "full_outer")
    present = F.when(F.col("_last").isNull(), F.col("added_on").isNotNull()).otherwise(F.col("_last") == "add")
    added_on = F.coalesce(F.col("_inserted_on"), F.col("added_on"))
    next_watch = touched.where(present).select("user_id", "stock_id", added_on.alias("added_on"))

    resolved = resolve_watch_symbols(requests, stocks)
    report = resolved.join(events.select("request_seq", "outcome"), "request_seq", "left").select(
        "request_seq", "user_id", "stock_id", "action", F.coalesce(F.col("outcome"), F.lit("unknown")).alias("outcome")
    )
    return next_watch, report


def _first_request_flags(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Requests with ``_first`` (earliest request for its pair) and ``_present`` (pair already watched).

    The earliest request per pair is a grouped minimum, combined map-side,
    so a pair requested a huge number of times costs no more than others.
    """
    firsts = requests.where(F.col("stock_id").isNotNull()).groupBy("user_id", "stock_id").agg(
        F.min("request_seq").alias("_first_seq")
    )
    present = entries.select("user_id", "stock_id").withColumn("_present", F.lit(True))
    return (
        requests.join(firsts, ["user_id", "stock_id"], "left")
        .join(present, ["user_id", "stock_id"], "left")
        .withColumn("_first", F.coalesce(F.col("request_seq") == F.col("_first_seq"), F.lit(False)))
        .withColumn("_present", F.coalesce(F.col("_present"), F.lit(False)))
    )


def watchlist_add(watch: DataFrame, requests: DataFrame, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk add requests against the watchlist as given: (next watchlist, outcomes).

    Outcome ``unknown`` when the symbol matches no stock, ``already_present``
    when the pair exists or an earlier add inserted it, else ``added``.
    """
    entries = watch.dropDuplicates(["user_id", "stock_id"]).select(*WATCH_COLUMNS)
    adds = resolve_watch_symbols(requests, stocks).where(F.col("action") == "add")
    tagged = _first_request_flags(adds, entries)
    outcome = (
        F.when(F.col("stock_id").isNull(), "unknown")
        .when(F.col("_present") | ~F.col("_first"), "already_present")
        .otherwise("added")
    )
    report = tagged.select("request_seq", "user_id", "stock_id", outcome.alias("outcome"))
    inserted = tagged.where(outcome == "added").select("user_id", "stock_id", F.col("requested_at").alias("added_on"))
    return entries.unionByName(inserted), report


def watchlist_remove(watch: DataFrame, requests: DataFrame, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk remove requests against the watchlist as given: (next watchlist, outcomes).

    Outcome ``removed`` for the first remove of a pair that exists, else
    ``not_found`` (unknown symbols included).
    """
    entries = watch.dropDuplicates(["user_id", "stock_id"]).select(*WATCH_COLUMNS)
    removes = resolve_watch_symbols(requests, stocks).where(F.col("action") == "remove")
    tagged = _first_request_flags(removes, entries)
    removed = F.col("_present") & F.col("_first")
    outcome = F.when(removed, "removed").otherwise("not_found")
    report = tagged.select("request_seq", "user_id", "stock_id", outcome.alias("outcome"))
    gone = tagged.where(removed).select("user_id", "stock_id")
    return entries.join(gone, ["user_id", "stock_id"], "left_anti"), report

