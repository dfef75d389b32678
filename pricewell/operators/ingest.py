"""Planning, normalising and grading ingestion requests.

A request asks for a date window and a list of symbols. Planning turns it
into a window and a mode, resolving turns its symbol text into stocks, and
grading says which symbols the request's download batch actually covered.
All of it works on tables of requests, so any number of runs is planned in
one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import (
    is_blank,
    is_nan_text,
    leading_iso_date,
    strip_ws,
    text_to_price,
    text_to_volume,
    utc_date,
)

BACKFILL_DAYS = 365
INCREMENTAL_DAYS = 7
MAX_FAILED_SHARE = 0.4

NORMALIZED_COLUMNS = (
    "symbol", "trade_date", "open", "high", "low", "close", "volume", "source", "batch_id", "fetched_at",
)
PLAN_COLUMNS = ("request_id", "mode", "window_start", "window_end", "error")


# ---------------------------------------------------------------- normalise

def vendor_symbol(c: str | Column = "ticker") -> Column:
    """A vendor ticker as a symbol: white space trimmed, upper-cased."""
    return F.upper(strip_ws(c))


def tag_downloads(downloads: DataFrame) -> DataFrame:
    """Vendor rows with their parsed trade date and the reason a row is dropped.

    ``drop_reason`` is ``bad_date`` when ``bar_time`` does not start with a
    YYYY-MM-DD date, ``missing_close`` when the close text is NULL or NaN,
    and NULL for a kept row.
    """
    trade_date = leading_iso_date("bar_time")
    close = F.col("close_text")
    reason = F.when(trade_date.isNull(), "bad_date").when(close.isNull() | is_nan_text(close), "missing_close")
    return downloads.withColumn("trade_date", trade_date).withColumn("drop_reason", reason)


def normalize_bars(downloads: DataFrame, source: str = "feed_a") -> DataFrame:
    """Coerce downloaded vendor text into typed bars.

    The trade date is the exchange's local date written at the start of
    ``bar_time``, never shifted through a time zone. Prices are rounded half
    away from zero to 4 places; junk text becomes NULL. Volume is truncated
    toward zero and stays NULL when missing. A NaN or missing close drops
    the row; other unreadable close text keeps it with a NULL close.
    """
    kept = tag_downloads(downloads).where(F.col("drop_reason").isNull())
    return kept.select(
        vendor_symbol("ticker").alias("symbol"),
        "trade_date",
        *[text_to_price(f"{p}_text").alias(p) for p in ("open", "high", "low", "close")],
        text_to_volume("volume_text").alias("volume"),
        F.lit(source).alias("source"),
        "batch_id",
        "fetched_at",
    )


def drop_counts(downloads: DataFrame) -> DataFrame:
    """Per batch: rows received, kept and dropped for each reason."""
    tagged = tag_downloads(downloads)
    reason = F.col("drop_reason")
    return tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(reason.isNull()).alias("rows_kept"),
        F.count_if(reason == "bad_date").alias("dropped_bad_date"),
        F.count_if(reason == "missing_close").alias("dropped_missing_close"),
    )


# --------------------------------------------------------------------- plan

def _given_date(c: str) -> tuple[Column, Column, Column]:
    """(present, parsed, bad) for an optional ISO date text."""
    present = ~is_blank(c)
    text = strip_ws(c)
    parsed = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return present, parsed, present & parsed.isNull()


def raw_is_empty(raw: DataFrame) -> DataFrame:
    """One row telling whether the landing table has no rows; reads at most one row."""
    return raw.select(F.lit(1).alias("one")).limit(1).agg((F.count(F.lit(1)) == 0).alias("raw_empty"))


def plan_windows(requests: DataFrame, empty: Column) -> DataFrame:
    """Window and mode of each request, given whether the landing table is empty.

    ``empty`` is a boolean column; today is the UTC date of ``requested_at``.
    Any explicit bound gives BACKFILL_RANGE: the end defaults to today, the
    start to the end minus 365 days, then the end is clamped to today.
    Otherwise an empty landing table gives BACKFILL over 365 days and a
    non-empty one INCREMENTAL over 7. Windows include both ends. The first
    error that applies wins: bad_date, future_start, start_after_end.
    """
    today = utc_date("requested_at")
    s_present, s_date, s_bad = _given_date("start_text")
    e_present, e_date, e_bad = _given_date("end_text")
    explicit = s_present | e_present
    end0 = F.coalesce(e_date, today)
    start = F.coalesce(s_date, F.date_sub(end0, BACKFILL_DAYS))
    end = F.least(end0, today)
    error = (
        F.when(s_bad | e_bad, "bad_date")
        .when(explicit & (start > today), "future_start")
        .when(explicit & (start > end), "start_after_end")
    )
    mode = F.when(explicit, "BACKFILL_RANGE").when(empty, "BACKFILL").otherwise("INCREMENTAL")
    w_start = (
        F.when(explicit, start)
        .when(empty, F.date_sub(today, BACKFILL_DAYS))
        .otherwise(F.date_sub(today, INCREMENTAL_DAYS))
    )
    w_end = F.when(explicit, end).otherwise(today)
    return requests.select(
        "*",
        F.when(error.isNull(), mode).alias("mode"),
        F.when(error.isNull(), w_start).alias("window_start"),
        F.when(error.isNull(), w_end).alias("window_end"),
        error.alias("error"),
    )


def plan_ingestion_windows(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Turn each request into a load window and mode, or an error."""
    planned = plan_windows(requests.crossJoin(raw_is_empty(raw)), F.col("raw_empty"))
    return planned.select(*PLAN_COLUMNS)


# ------------------------------------------------------------------ symbols

def resolve_symbols(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each request's symbol list resolved against the stock dimension.

    Tokens are split on commas, trimmed and upper-cased; empty tokens are
    dropped and repeats keep their first position. A request with no token
    means every active stock, ordered by symbol. A token matches the stock
    whose upper-cased symbol equals it, active or not.
    """
    tokens = requests.select(
        "request_id", F.posexplode_outer(F.split(F.col("symbols_text"), ",")).alias("p", "tok")
    ).select("request_id", "p", F.upper(strip_ws(F.col("tok"))).alias("symbol"))
    tokens = tokens.where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    first = tokens.groupBy("request_id", "symbol").agg(F.min("p").alias("p"))
    by_upper = stocks.groupBy(F.upper(F.col("symbol")).alias("symbol")).agg(F.min("stock_id").alias("stock_id"))
    listed = first.join(by_upper, "symbol", "left")
    listed = listed.withColumn(
        "pos", F.row_number().over(Window.partitionBy("request_id").orderBy("p"))
    ).drop("p")

    blank = requests.select("request_id").join(first.select("request_id").distinct(), "request_id", "left_anti")
    active = stocks.where(F.col("is_active")).select("symbol", "stock_id")
    everything = blank.crossJoin(active).withColumn(
        "pos", F.row_number().over(Window.partitionBy("request_id").orderBy("symbol"))
    )
    both = listed.unionByName(everything)
    return both.select(
        "request_id", F.col("pos").cast("int"), "symbol", "stock_id", F.col("stock_id").isNotNull().alias("known")
    )


def unknown_symbols(resolved: DataFrame) -> DataFrame:
    """Per request with unknown symbols: the message naming them in list order."""
    unknown = resolved.where(~F.col("known"))
    return unknown.groupBy("request_id").agg(
        F.concat(
            F.lit("unknown symbols: "),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "symbol"))), lambda x: x["symbol"]), ", "),
        ).alias("unknown_message")
    )


def plans_with_symbols(planned: DataFrame, resolved: DataFrame) -> DataFrame:
    """Planned requests with their planning error or unknown-symbol message."""
    return planned.join(unknown_symbols(resolved), "request_id", "left").withColumn(
        "problem", F.coalesce(F.col("error"), F.col("unknown_message"))
    )


# --------------------------------------------------------------------- scan

def scan_requests(normalized: DataFrame, plans: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rows of each runnable request's batch, for its symbols, inside its window.

    ``normalized`` needs ``batch_id``, ``symbol`` and ``trade_date``; the
    other columns are carried along. Requests with a problem read nothing.
    The comparison of the window's ends, which always holds, tells Spark that the requests
    are few, so that it reads only their batches of a table stored by batch.
    """
    runnable = plans.where(F.col("problem").isNull() & (F.col("window_start") <= F.col("window_end"))).select("request_id", "batch_id", "window_start", "window_end")
    wanted = resolved.select("request_id", "symbol", "pos").join(runnable, "request_id", "inner")
    rows = normalized.join(wanted, ["batch_id", "symbol"], "inner")
    return rows.where(F.col("trade_date").between(F.col("window_start"), F.col("window_end")))


def scan_vendor_bars(downloads: DataFrame, plans: DataFrame, resolved: DataFrame) -> DataFrame:
    """Download rows the planned requests asked for, with the request id, unchanged."""
    keyed = downloads.withColumn("symbol", vendor_symbol("ticker")).withColumn("trade_date", leading_iso_date("bar_time"))
    rows = scan_requests(keyed.where(F.col("trade_date").isNotNull()), plans, resolved)
    return rows.select(
        "request_id", "batch_id", "ticker", "bar_time", "open_text", "high_text", "low_text",
        "close_text", "volume_text", "fetched_at",
    )


# -------------------------------------------------------------------- grade

def grade_status(total: Column, failed: Column) -> Column:
    """SUCCESS with no failures, FAILED with none requested or too many failed, else PARTIAL."""
    return (
        F.when(total == 0, "FAILED")
        .when(failed == 0, "SUCCESS")
        .when(failed / total > F.lit(MAX_FAILED_SHARE), "FAILED")
        .otherwise("PARTIAL")
    )


def grade_ingestion_runs(plans: DataFrame, resolved: DataFrame, normalized: DataFrame) -> DataFrame:
    """Grade each runnable request's download.

    A symbol is ok when the request's batch kept at least one row for it in
    the window (a NULL close counts). The message names the window and
    either says all symbols are ok or lists the failed ones in list order.
    """
    runnable = plans.where(F.col("problem").isNull())
    per_symbol = scan_requests(normalized, plans, resolved).groupBy("request_id", "symbol").agg(
        F.count(F.lit(1)).alias("n")
    )
    symbols = resolved.join(runnable.select("request_id"), "request_id", "left_semi").join(
        per_symbol, ["request_id", "symbol"], "left"
    )
    ok = F.col("n").isNotNull()
    graded = symbols.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("symbols_total"),
        F.count_if(ok).cast("int").alias("symbols_ok"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.array_sort(F.collect_list(F.when(~ok, F.struct("pos", "symbol")))).alias("_failed"),
    )
    graded = runnable.select("request_id", "batch_id", "mode", "window_start", "window_end").join(
        graded, "request_id", "left"
    )
    total = F.coalesce(F.col("symbols_total"), F.lit(0)).cast("int")
    okc = F.coalesce(F.col("symbols_ok"), F.lit(0)).cast("int")
    failed_list = F.array_join(F.transform(F.coalesce(F.col("_failed"), F.array()), lambda x: x["symbol"]), ", ")
    header = F.concat(
        F.lit("window "), F.col("mode"), F.lit(" "), F.date_format("window_start", "yyyy-MM-dd"),
        F.lit(" -> "), F.date_format("window_end", "yyyy-MM-dd"), F.lit(";"),
    )
    message = F.concat(
        header,
        F.when(total - okc == 0, F.lit(" all symbols ok")).otherwise(F.concat(F.lit(" failed symbols: "), failed_list)),
    )
    return graded.select(
        "request_id", "batch_id", "mode", "window_start", "window_end",
        total.alias("symbols_total"), okc.alias("symbols_ok"), (total - okc).cast("int").alias("symbols_failed"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        grade_status(total, total - okc).alias("status"),
        message.alias("message"),
    )


# ------------------------------------------------------------------- lookups

def latest_loaded_dates(raw: DataFrame) -> DataFrame:
    """Newest landed trade date per exact symbol text."""
    return raw.groupBy("symbol").agg(F.max("trade_date").alias("latest_trade_date"))


def active_symbol_map(stocks: DataFrame) -> DataFrame:
    """Symbol to stock_id for active stocks."""
    return stocks.where(F.col("is_active")).select("symbol", "stock_id")
