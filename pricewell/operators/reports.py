"""Dashboard and analyst reports over stocks, staged prices and metrics.

Each report is a lazy DataFrame; Catalyst prunes the scans to the columns a
report uses. Rankings over whole results are exposed as a ``rank`` column so
that consumers never depend on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import exact_mean, strip_ws
from pricewell.operators.metrics import latest_per_stock
from pricewell.schemas import PERCENT

STOCK_COLUMNS = ("stock_id", "symbol", "company_name", "sector", "exchange")
LATEST_METRIC_COLUMNS = (
    "close", "daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_7d", "volume_avg_7d",
)
OVERVIEW_COLUMNS = (*STOCK_COLUMNS, "latest_date", *LATEST_METRIC_COLUMNS)
SORT_KEYS = ("symbol", "company_name", "sector", "close", "daily_return")
UNCLASSIFIED = "Unclassified"


def ranked(df: DataFrame, order: list[Column], name: str = "rank", partition: list[str] | None = None) -> DataFrame:
    """Add a 1-based position under ``order``.

    Without ``partition`` the ranking is global, which Spark evaluates in one
    task; it is only applied to results bounded by the stock or sector list
    or cut by a limit, never to fact tables.
    """
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def sector_name(c: str = "sector") -> Column:
    """NULL sector reads as 'Unclassified'; an empty sector stays its own group."""
    return F.coalesce(F.col(c), F.lit(UNCLASSIFIED))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    latest = latest_per_stock(metrics)
    return latest.select("stock_id", F.col("trade_date").alias("latest_date"), *LATEST_METRIC_COLUMNS)


def stock_overview(stocks: DataFrame, metrics: DataFrame, sector: str | None = None) -> DataFrame:
    """Every active stock with its latest metrics, NULL metrics when it has none.

    A blank ``sector`` means no filter; otherwise the sector must match exactly.
    """
    active = stocks.where(F.col("is_active"))
    if sector is not None and sector.strip():
        active = active.where(F.col("sector") == F.lit(sector))
    return active.select(*STOCK_COLUMNS).join(latest_metrics(metrics), "stock_id", "left").select(*OVERVIEW_COLUMNS)


def stock_detail(stocks: DataFrame, metrics: DataFrame, symbol: str) -> DataFrame:
    """One stock's card by case-insensitive symbol, inactive stocks included."""
    wanted = stocks.where(F.upper(F.col("symbol")) == F.upper(F.lit(symbol)))
    return wanted.select(*STOCK_COLUMNS).join(latest_metrics(metrics), "stock_id", "left").select(*OVERVIEW_COLUMNS)


def stocks_named(stocks: DataFrame, symbol: str) -> DataFrame:
    """The stocks whose symbol equals ``symbol`` apart from case and surrounding white space."""
    return stocks.where(F.upper(F.col("symbol")) == F.upper(F.lit(symbol.strip())))


def latest_snapshot(stocks: DataFrame, metrics: DataFrame, staged: DataFrame) -> DataFrame:
    """Active stocks that have metrics, at each one's newest date, with that day's volume."""
    latest = latest_per_stock(metrics).drop("symbol", "volume_avg_7d")
    day_volume = staged.select("stock_id", "trade_date", "volume")
    active = stocks.where(F.col("is_active")).select("stock_id", "symbol", "company_name", "sector")
    return (
        active.join(latest, "stock_id", "inner")
        .join(day_volume, ["stock_id", "trade_date"], "left")
        .select(
            "stock_id", "symbol", "company_name", "sector", "trade_date", "close", "daily_return",
            "moving_avg_7d", "moving_avg_30d", "volatility_7d", "volume",
        )
    )


def price_history(metrics: DataFrame, as_of: dt.date, days: int = 90, symbol: str | None = None) -> DataFrame:
    """Metric rows dated on or after ``as_of - days``, oldest first per stock.

    Metrics are computed on the whole history before the cut, so a window
    never restarts at the start of the range. ``symbol`` (case-insensitive)
    narrows the report to one stock.
    """
    if not 1 <= days <= 3650:
        raise ValueError("days must be between 1 and 3650")
    recent = metrics.where(F.col("trade_date") >= F.date_sub(F.lit(as_of), days))
    if symbol is not None:
        recent = recent.where(F.upper(F.col("symbol")) == F.upper(F.lit(symbol)))
    recent = ranked(recent, [F.col("trade_date")], "pos", partition=["stock_id"])
    return recent.select(
        "stock_id", "symbol", "trade_date", "pos", "close", "daily_return",
        "moving_avg_7d", "moving_avg_30d", "volatility_7d", "volume_avg_7d",
    )


def search_stocks(stocks: DataFrame, needle: str | None) -> DataFrame:
    """Active stocks whose symbol or company name contains ``needle``.

    The match is a literal substring on lower-cased text: ``%``, ``_`` and
    ``.`` are ordinary characters. A blank needle keeps every stock.
    """
    active = stocks.where(F.col("is_active"))
    text = (needle or "").strip()
    if text:
        lowered = F.lower(F.lit(text))
        active = active.where(F.lower(F.col("symbol")).contains(lowered) | F.lower(F.col("company_name")).contains(lowered))
    return active.select("stock_id", "symbol", "company_name")


def sort_stocks(overview: DataFrame, by: str = "symbol", order: str = "asc") -> DataFrame:
    """Order the overview by one key, NULLs last in both directions, ties by symbol."""
    if by not in SORT_KEYS:
        raise ValueError(f"cannot sort by {by!r}; allowed keys are {', '.join(SORT_KEYS)}")
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc' or 'desc'")
    key = F.col(by).asc_nulls_last() if order == "asc" else F.col(by).desc_nulls_last()
    return ranked(overview, [key, F.col("symbol").asc()]).select("stock_id", "symbol", "daily_return", "rank")


def top_movers(metrics: DataFrame, stocks: DataFrame, limit: int = 5) -> DataFrame:
    """Best and worst daily returns on the newest date of the whole metrics table.

    Signs are ignored and inactive stocks count; a stock can be on both
    sides when there are fewer than ``2 * limit`` candidates. Each side is a
    distributed top-k: every task keeps its best ``limit`` rows.
    """
    if not 1 <= limit <= 20:
        raise ValueError("limit must be between 1 and 20")
    newest = metrics.agg(F.max("trade_date").alias("trade_date"))
    info = stocks.select("stock_id", "company_name", "sector")
    candidates = (
        metrics.join(newest, "trade_date", "inner")
        .where(F.col("daily_return").isNotNull())
        .join(info, "stock_id", "left")
    )
    sides = []
    for side, key in (("gainer", F.col("daily_return").desc()), ("loser", F.col("daily_return").asc())):
        top = candidates.orderBy(key, F.col("symbol").asc()).limit(limit)
        sides.append(ranked(top.withColumn("side", F.lit(side)), [key, F.col("symbol").asc()]))
    return sides[0].unionByName(sides[1]).select(
        "side", "rank", "stock_id", "symbol", "company_name", "sector", "trade_date", "close", "daily_return"
    )


def mean_return(c: str = "daily_return") -> Column:
    """Exact mean of the non-NULL returns, 4 places, NULL when there are none."""
    return exact_mean(F.sum(F.col(c)), F.count(F.col(c)), 4, PERCENT)


def sector_summary(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per sector: active stocks with metrics and their unweighted mean latest return."""
    latest = latest_per_stock(metrics).select("stock_id", "daily_return")
    active = stocks.where(F.col("is_active")).select("stock_id", sector_name().alias("sector"))
    summary = active.join(latest, "stock_id", "inner").groupBy("sector").agg(
        F.count(F.lit(1)).alias("stock_count"), mean_return().alias("avg_daily_return")
    )
    return ranked(summary, [F.col("avg_daily_return").desc_nulls_last(), F.col("sector").asc()])


def sector_daily_returns(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per sector and trading day, the unweighted mean daily return of its active stocks."""
    active = stocks.where(F.col("is_active")).select("stock_id", sector_name().alias("sector"))
    return (
        metrics.select("stock_id", "trade_date", "daily_return")
        .join(active, "stock_id", "inner")
        .groupBy("sector", "trade_date")
        .agg(F.count(F.lit(1)).alias("stock_count"), mean_return().alias("avg_daily_return"))
    )


def sector_options(stocks: DataFrame) -> DataFrame:
    """Distinct non-empty sectors of active stocks in code-point order."""
    sectors = (
        stocks.where(F.col("is_active") & F.col("sector").isNotNull() & (F.col("sector") != F.lit("")))
        .select("sector")
        .distinct()
    )
    return ranked(sectors, [F.col("sector").asc()])


def freshness_report(staged: DataFrame, as_of: dt.date, stale_days: int = 3) -> DataFrame:
    """One row: newest date, days behind ``as_of``, coverage and staleness."""
    summary = staged.agg(
        F.max("trade_date").alias("latest_trade_date"),
        F.count_distinct("stock_id").alias("stocks_covered"),
        F.count(F.lit(1)).alias("total_price_rows"),
    )
    behind = F.datediff(F.lit(as_of), F.col("latest_trade_date"))
    return summary.select(
        "latest_trade_date",
        behind.cast("int").alias("days_behind"),
        "stocks_covered",
        "total_price_rows",
        ((F.col("total_price_rows") == 0) | F.coalesce(behind > stale_days, F.lit(False))).alias("is_stale"),
    )


def stock_staleness(stocks: DataFrame, staged: DataFrame, as_of: dt.date, stale_days: int = 3) -> DataFrame:
    """Per active stock, how many days its newest staged bar lags ``as_of``."""
    newest = staged.groupBy("stock_id").agg(F.max("trade_date").alias("latest_trade_date"))
    behind = F.datediff(F.lit(as_of), F.col("latest_trade_date")).cast("int")
    return (
        stocks.where(F.col("is_active"))
        .select("stock_id", "symbol")
        .join(newest, "stock_id", "left")
        .select(
            "stock_id", "symbol", "latest_trade_date", behind.alias("days_behind"),
            F.coalesce(behind > stale_days, F.lit(True)).alias("is_stale"),
        )
    )


def coverage_gaps(staged: DataFrame) -> DataFrame:
    """Per stock, trading days inside its staged history with no staged bar.

    The calendar is the set of dates any stock was staged on. It is bounded
    by the length of the history, not by the number of stocks, so numbering
    it in one task is cheap; each stock's first and last date are then
    looked up in it.
    """
    calendar = ranked(staged.select("trade_date").distinct(), [F.col("trade_date")], "day_no")
    spans = staged.groupBy("stock_id").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("staged_days"),
    )
    first = calendar.select(F.col("trade_date").alias("first_date"), F.col("day_no").alias("first_no"))
    last = calendar.select(F.col("trade_date").alias("last_date"), F.col("day_no").alias("last_no"))
    return spans.join(first, "first_date").join(last, "last_date").select(
        "stock_id", "first_date", "last_date", "staged_days",
        (F.col("last_no") - F.col("first_no") + 1 - F.col("staged_days")).cast("bigint").alias("missing_days"),
    )


def unique_watch_entries(watch: DataFrame) -> DataFrame:
    """Watch entries with copies of one (user_id, stock_id) pair counted once."""
    return watch.dropDuplicates(["user_id", "stock_id"])


def watchlist_view(watch: DataFrame, stocks: DataFrame, metrics: DataFrame, user_id: int | None = None) -> DataFrame:
    """Watched stocks with when they were added and latest metrics, newest addition first.

    ``user_id=None`` reports every user. Inactive stocks stay visible.
    """
    entries = unique_watch_entries(watch)
    if user_id is not None:
        entries = entries.where(F.col("user_id") == F.lit(user_id))
    latest = latest_per_stock(metrics).select(
        "stock_id", "trade_date", "close", "daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_7d"
    )
    view = (
        entries.join(stocks.select("stock_id", "symbol", "company_name", "sector"), "stock_id", "inner")
        .join(latest, "stock_id", "left")
    )
    view = ranked(view, [F.col("added_on").desc(), F.col("symbol").asc()], partition=["user_id"])
    return view.select(
        "user_id", "stock_id", "rank", "symbol", "company_name", "sector", "added_on", "trade_date",
        "close", "daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_7d",
    )


def watchlist_page(watch: DataFrame, stocks: DataFrame, metrics: DataFrame, user_id: int) -> DataFrame:
    """One user's watched stocks with latest metrics, and the active stocks they can still add.

    ``metrics`` needs the watched stocks only.
    """
    watched = watchlist_view(watch, stocks, metrics, user_id).withColumn("section", F.lit("watched"))
    own = watch.where(F.col("user_id") == F.lit(user_id)).select("stock_id")
    addable = ranked(stocks.where("is_active").join(own, "stock_id", "left_anti"), [F.col("symbol").asc(), F.col("stock_id").asc()])
    addable = addable.select("stock_id", "rank", "symbol", "company_name", "sector", F.lit("addable").alias("section"))
    return watched.drop("user_id").unionByName(addable, allowMissingColumns=True).select(
        "stock_id", "section", "rank", "symbol", "company_name", "sector", "added_on", "trade_date",
        "close", "daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_7d",
    )


def watchlist_digest(view: DataFrame) -> DataFrame:
    """Per user: watchlist size, mean latest return, best and worst watched stock."""
    ret = F.col("daily_return")
    has_ret = ret.isNotNull()
    return view.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("watched"),
        F.count(ret).alias("with_metrics"),
        mean_return().alias("avg_daily_return"),
        F.min_by("symbol", F.when(has_ret, F.struct((-ret).alias("r"), F.col("symbol")))).alias("best_symbol"),
        F.min_by("symbol", F.when(has_ret, F.struct(ret.alias("r"), F.col("symbol")))).alias("worst_symbol"),
    )


def watchlist_candidates(users: DataFrame, watch: DataFrame, stocks: DataFrame) -> DataFrame:
    """For every user, the active stocks they do not watch yet.

    The result is the product of users and active stocks minus the watched
    pairs, so it grows with both. Each user's watched stocks are gathered
    first and the active list, the small side, is sent to every task: pairs
    are made and filtered in place and never shuffled.
    """
    session = users.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    active = stocks.where(F.col("is_active")).select("stock_id")
    watched = watch.groupBy("user_id").agg(F.collect_set("stock_id").alias("_watched"))
    known = users.select("user_id").distinct().join(watched, "user_id", "left").repartition(tasks)
    is_watched = F.coalesce(F.array_contains("_watched", F.col("stock_id")), F.lit(False))
    return known.crossJoin(F.broadcast(active)).where(~is_watched).select("user_id", "stock_id")


def stock_watch_popularity(watch: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stocks ranked by how many users watch them; unknown stock ids are ignored.

    Counting is a grouped aggregate with map-side partial counts, so a stock
    watched by most users costs no more than any other.
    """
    watchers = watch.groupBy("stock_id").agg(F.count(F.lit(1)).alias("watchers"))
    counted = watchers.join(stocks.select("stock_id", "symbol"), "stock_id", "inner")
    return ranked(counted, [F.col("watchers").desc(), F.col("symbol").asc()]).select(
        "stock_id", "symbol", "watchers", "rank"
    )


def stocks_missing_history(stocks: DataFrame, raw: DataFrame) -> DataFrame:
    """Active stocks with no landed bar under their exact symbol.

    ``lookalike_rows`` counts landed rows whose symbol only matches after
    trimming white space and upper-casing, i.e. bars landed under a variant
    spelling.
    """
    def normal(c: str) -> Column:
        return F.upper(strip_ws(F.col(c)))

    landed = raw.select("symbol").distinct()
    missing = stocks.where(F.col("is_active")).join(landed, "symbol", "left_anti")
    variants = raw.groupBy(normal("symbol").alias("norm")).agg(F.count(F.lit(1)).alias("lookalike_rows"))
    return (
        missing.withColumn("norm", normal("symbol"))
        .join(variants, "norm", "left")
        .select("stock_id", "symbol", "created_at", F.coalesce(F.col("lookalike_rows"), F.lit(0)).cast("bigint").alias("lookalike_rows"))
    )


def market_breadth(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per trading day: how many active stocks rose, fell, stayed flat or had no return.

    ``advance_decline_ratio`` is advancers / decliners to 4 places, NULL on
    a day without decliners.
    """
    active = stocks.where(F.col("is_active")).select("stock_id")
    ret = F.col("daily_return")
    daily = metrics.join(active, "stock_id", "left_semi").groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count_if(ret > 0).cast("bigint").alias("advancers"),
        F.count_if(ret < 0).cast("bigint").alias("decliners"),
        F.count_if(ret == 0).cast("bigint").alias("unchanged"),
        F.count_if(ret.isNull()).cast("bigint").alias("no_return"),
    )
    ratio = F.when(
        F.col("decliners") > 0,
        F.round(F.col("advancers").cast("decimal(20,0)") / F.col("decliners").cast("decimal(20,0)"), 4),
    ).cast("decimal(14,4)")
    return daily.withColumn("advance_decline_ratio", ratio)


def symbol_variants(raw: DataFrame, stocks: DataFrame) -> DataFrame:
    """Landed symbols that match no stock exactly but do after trimming and upper-casing.

    One row per landed variant spelling with the stock it would belong to,
    its landed rows (copies included) and its newest trade date; these bars
    are orphans until the feed's spelling is fixed.
    """
    norm = F.upper(strip_ws(F.col("symbol")))
    landed = raw.join(stocks.select("symbol"), "symbol", "left_anti").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.max("trade_date").alias("latest_trade_date")
    )
    targets = stocks.select(F.upper(strip_ws(F.col("symbol"))).alias("_norm"), "stock_id", F.col("symbol").alias("stock_symbol"))
    return landed.withColumn("_norm", norm).join(targets, "_norm", "inner").select(
        F.col("symbol").alias("landed_symbol"), "stock_id", "stock_symbol", "landed_rows", "latest_trade_date"
    )


def warehouse_counts(stocks: DataFrame, raw: DataFrame, prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Row counts of the stock, landing, price and metric tables, and the price date range.

    Each table is counted by one aggregate; the range reads 'MIN to MAX' of
    the prices' trade dates, NULL when there are none.
    """
    price_range = F.when(
        F.count(F.lit(1)) > 0,
        F.concat(F.date_format(F.min("trade_date"), "yyyy-MM-dd"), F.lit(" to "), F.date_format(F.max("trade_date"), "yyyy-MM-dd")),
    )
    out = None
    for name, df in (("stocks", stocks), ("daily_prices_raw", raw), ("daily_prices", prices), ("stock_metrics", metrics)):
        rng = price_range if name == "daily_prices" else F.lit(None).cast("string")
        part = df.agg(F.count(F.lit(1)).alias("row_count"), rng.alias("date_range")).select(
            F.lit(name).alias("table_name"), "row_count", "date_range"
        )
        out = part if out is None else out.unionByName(part)
    return out
