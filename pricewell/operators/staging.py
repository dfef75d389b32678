"""From landed bars to staged daily prices.

Landing keeps every revision of a bar. Staging keeps the newest revision of
each (symbol, trade_date), attaches the active stock it belongs to and
drops bars whose prices are missing, non-positive or inconsistent, or whose
date lies in the future. Validation happens after deduplication on purpose:
a bad newest revision removes the day, and an older good revision does not
come back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_KEY = ("symbol", "trade_date")

RAW_COLUMNS = (
    "id", "symbol", "trade_date", "open", "high", "low", "close",
    "volume", "source", "ingested_at", "batch_id",
)

STAGED_COLUMNS = (
    "stock_id", "symbol", "trade_date", "open", "high", "low", "close", "volume", "ingested_at",
)

# Reasons a newest landed bar is kept out of staging, in the order they are tested.
REJECT_REASONS = (
    "unknown_symbol", "inactive_stock", "null_price", "non_positive_price",
    "high_below_low", "open_outside_range", "close_outside_range", "future_date",
)


def newest_first(*key: str, order: tuple[str, ...] = ("ingested_at", "id")) -> Window:
    return Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])


def dedupe_latest(raw: DataFrame, key: tuple[str, ...] = BAR_KEY) -> DataFrame:
    """Keep the newest landing of each bar: greatest ``ingested_at``, then ``id``.

    Planned as a grouped top-1: Spark applies a partial limit on each map
    task before the shuffle, so a key landed many times is reduced to one
    row per task before any data moves.
    """
    rn = F.row_number().over(newest_first(*key))
    return raw.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def is_valid_bar(as_of: dt.date | Column) -> Column:
    """True when all four prices are present and positive, the range is
    consistent and the bar is not dated after ``as_of``. Volume is not checked."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    present = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    positive = (o > 0) & (h > 0) & (l > 0) & (c > 0)
    consistent = (h >= l) & o.between(l, h) & c.between(l, h)
    return F.coalesce(present & positive & consistent & (F.col("trade_date") <= F.lit(as_of)), F.lit(False))


def valid_bars(bars: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Landed rows that pass validation, row by row; copies stay copies."""
    return bars.where(is_valid_bar(as_of))


def active_stocks(stocks: DataFrame) -> DataFrame:
    return stocks.where(F.col("is_active")).select("stock_id", "symbol")


def resolve_stock_ids(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Attach ``stock_id`` by exact symbol; unknown and inactive symbols drop out.

    The stock dimension is joined by Spark's own choice: it is broadcast
    while its measured size is under the broadcast threshold and joined by
    sort-merge beyond it.
    """
    return bars.join(active_stocks(stocks), "symbol", "inner").select("stock_id", *bars.columns)


def stage_daily_prices(raw: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest revision per bar of an active stock, validated, volume NULL as 0.

    Rows of unknown or inactive symbols are dropped before the shuffle;
    that is equivalent to dropping them after deduplication because the
    symbol is part of the bar key.
    """
    newest = dedupe_latest(resolve_stock_ids(raw, stocks))
    return valid_bars(newest, as_of).select(
        "stock_id", "symbol", "trade_date", "open", "high", "low", "close",
        F.coalesce(F.col("volume"), F.lit(0).cast("bigint")).alias("volume"),
        "ingested_at",
    )


def reject_reason(as_of: dt.date) -> Column:
    """First reason a newest bar is kept out of staging, NULL when it is staged.

    Expects ``known`` (some stock has the exact symbol) and ``active``.
    """
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    checks = [
        (~F.col("known"), "unknown_symbol"),
        (~F.col("active"), "inactive_stock"),
        (o.isNull() | h.isNull() | l.isNull() | c.isNull(), "null_price"),
        ((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), "non_positive_price"),
        (h < l, "high_below_low"),
        ((o < l) | (o > h), "open_outside_range"),
        ((c < l) | (c > h), "close_outside_range"),
        (F.col("trade_date") > F.lit(as_of), "future_date"),
    ]
    expr = None
    for cond, name in checks:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def symbol_status(stocks: DataFrame) -> DataFrame:
    """One row per stored symbol: whether any stock with that exact symbol is active."""
    return stocks.groupBy("symbol").agg(F.max(F.col("is_active")).alias("active")).withColumn("known", F.lit(True))


def quarantine_rejected_bars(raw: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Every newest landed bar that staging rejects, with the first failing reason.

    Staged keys and quarantined keys together are exactly the newest keys.
    """
    newest = dedupe_latest(raw)
    tagged = (
        newest.join(symbol_status(stocks), "symbol", "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
        .withColumn("active", F.coalesce(F.col("active"), F.lit(False)))
        .withColumn("reason", reject_reason(as_of))
    )
    return tagged.where(F.col("reason").isNotNull()).select(
        "symbol", "trade_date", "id", "reason", "open", "high", "low", "close", "volume"
    )


def hidden_good_revisions(raw: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Bars of active stocks whose newest revision is invalid while an older one was valid.

    Such a day disappears from staging although a good value was landed.
    """
    bars = raw.join(active_stocks(stocks).select("symbol"), "symbol", "left_semi")
    bars = bars.withColumn("valid", is_valid_bar(as_of))
    newest = dedupe_latest(bars).where(~F.col("valid")).select(*BAR_KEY, F.col("id").alias("newest_id"))
    last_good = dedupe_latest(bars.where(F.col("valid"))).select(*BAR_KEY, F.col("id").alias("last_good_id"))
    landings = bars.groupBy(*BAR_KEY).agg(F.count_distinct("id").alias("landings"))
    return newest.join(last_good, list(BAR_KEY)).join(landings, list(BAR_KEY)).select(
        "symbol", "trade_date", "newest_id", "last_good_id", "landings"
    )
