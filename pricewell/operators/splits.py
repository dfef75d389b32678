"""Metrics on split-adjusted prices, and what they are used for.

Vendor prices are unadjusted: on the day of a 5-for-1 split the close falls to a
fifth, which looks like a crash in every return and average across that day.
Here splits are found from the prices themselves, earlier closes and volumes are
restated in today's shares, and all trailing metrics are computed again.
Trend signals and the dependence on the market index build on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.metrics import running, series_window, with_metrics
from pricewell.schemas import PERCENT, PRICE

SPLIT_RATIOS = (2, 3, 5, 10)
METRICS = ("daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_7d", "volume_avg_7d")


def whole(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def split_ratio(closes_before: list[Column], close: Column, next_close: Column) -> Column:
    """n if the level of the closes fell n-fold here, for an n in ``SPLIT_RATIOS``; else 1.

    Two closes before and two from here on must agree within 15 percent, so a
    single wrong close is no split. Without a next row, one close has to do.
    The comparison is exact: both sides are multiplied out.
    """
    ratio = F.lit(1)
    for n in SPLIT_RATIOS:
        def fell(before: Column, after: Column) -> Column:
            return (before * 100 >= after * (85 * n)) & (before * 100 <= after * (115 * n))
        fits = F.lit(True)
        for before in closes_before:
            fits &= fell(before, close) & (next_close.isNull() | fell(before, next_close))
        ratio = F.when(F.coalesce(fits, F.lit(False)), n).otherwise(ratio)
    return ratio


def adjust_for_splits(staged: DataFrame) -> DataFrame:
    """Staged prices with ``split_ratio``, ``later_splits``, ``adj_close`` and ``adj_volume``.

    ``later_splits`` multiplies the ratios of the stock's later rows. It is exact:
    the later splits of each ratio are counted and multiplied as whole numbers.
    """
    w = series_window()
    found = staged.withColumn("split_ratio", split_ratio(
        [F.lag("close", 1).over(w), F.lag("close", 2).over(w)], F.col("close"), F.lead("close").over(w)).cast("int"))
    splits = lambda n: F.count_if(F.col("split_ratio") == n)
    counted = found.withColumns({f"_{n}": splits(n).over(whole(w)) - splits(n).over(running(w)) for n in SPLIT_RATIOS})
    product = F.lit(1).cast("bigint")
    for n in SPLIT_RATIOS:
        product = product * F.expr(f"aggregate(array_repeat({n}L, cast(_{n} as int)), 1L, (p, r) -> p * r)")
    return (
        counted.withColumn("later_splits", product).drop(*[f"_{n}" for n in SPLIT_RATIOS])
        .withColumn("adj_close", F.round(F.col("close").cast("decimal(18,4)") / F.col("later_splits").cast("decimal(19,0)"), 4).cast(PRICE))
        .withColumn("adj_volume", F.col("volume") * F.col("later_splits")))


def split_adjusted_metrics(staged: DataFrame) -> DataFrame:
    """The five trailing metrics of every staged row on split-adjusted closes and volumes."""
    adjusted = adjust_for_splits(staged)
    series = adjusted.select(
        "stock_id", "trade_date", "split_ratio", "later_splits", "adj_close", "adj_volume",
        F.col("adj_close").alias("close"), F.col("adj_volume").alias("volume"))
    return with_metrics(series).select("stock_id", "trade_date", "split_ratio", "later_splits", "adj_close", "adj_volume", *METRICS)


def crossover_trades(adjusted: DataFrame) -> DataFrame:
    """One row per trade that holds a stock while its 7-day average is above its 30-day average.

    ``adjusted`` has the rows of ``split_adjusted_metrics``. A signal is known
    after the close, so a trade starts on the row after the first row of a run of
    such days, and ends two rows after its last one. A run that is not over by then
    is valued at the stock's newest close and has no exit.
    """
    w = series_window()
    up = F.coalesce(F.col("moving_avg_7d") > F.col("moving_avg_30d"), F.lit(False))
    day = lambda rows: F.lead(F.struct("trade_date", "adj_close"), rows).over(w)
    marked = adjusted.select("stock_id", "trade_date", "adj_close", up.alias("up")).select(
        "*", F.lag("up").over(w).alias("before"), F.lead("up").over(w).alias("after"),
        day(1).alias("next"), day(2).alias("second"), F.row_number().over(w).alias("place"),
        F.last("adj_close").over(whole(w)).alias("newest"))
    # Only the first and last rows of the runs are kept, so each run is one row and the next.
    first = F.col("up") & ~F.coalesce("before", F.lit(False))
    last = F.col("up") & ~F.coalesce("after", F.lit(False))
    ends = marked.select("*", first.alias("first"), last.alias("last")).where("first or last")
    runs = ends.withColumn("end", F.when(F.col("last"), F.struct("place", "second")).otherwise(F.lead(F.struct("place", "second")).over(w)))
    entry, exit_ = F.col("next.adj_close"), F.col("end.second.adj_close")
    change = (F.coalesce(exit_, "newest") - entry) * F.lit(100).cast("decimal(3,0)") / F.nullif(entry, F.lit(0))
    return runs.where("first and next is not null").select(
        "stock_id", F.col("next.trade_date").alias("entry_date"), entry.alias("entry_close"),
        F.col("end.second.trade_date").alias("exit_date"), exit_.alias("exit_close"),
        (F.col("end.place") - F.col("place") + 1).cast("bigint").alias("up_rows"), F.round(change, 4).cast(PERCENT).alias("return_pct"))


def index_beta(adjusted: DataFrame, stocks: DataFrame, index: str, suspect_pct: float = 40.0) -> DataFrame:
    """How strongly the daily returns of each active stock move with those of ``index``.

    Returns are paired by trade date; pairs with a missing return, or one beyond
    ``suspect_pct``, are left out. The index is one row per trading day, and each
    stock's covariance is a partial aggregate, so no stock's series is gathered.
    """
    limit = F.lit(suspect_pct).cast(PERCENT)
    usable = adjusted.where(F.abs("daily_return") <= limit).select("stock_id", "trade_date", F.col("daily_return").cast("double").alias("r"))
    market = usable.join(stocks.where(F.col("symbol") == index).select("stock_id"), "stock_id", "left_semi").select("trade_date", F.col("r").alias("m"))
    pairs = usable.join(market, "trade_date").groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("r", "m").alias("cov"), F.var_pop("m").alias("var_m"), F.var_pop("r").alias("var_r"),
        (F.min("m") < F.max("m")).alias("market_moves"), (F.min("r") < F.max("r")).alias("stock_moves"))
    listed = stocks.where(F.col("is_active") & (F.col("symbol") != index)).select("stock_id", "symbol")
    return listed.join(pairs, "stock_id", "left").select(
        "stock_id", "symbol", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.when(F.col("market_moves"), F.try_divide("cov", "var_m")).alias("beta"),
        F.when(F.col("market_moves") & F.col("stock_moves"), F.try_divide(F.col("cov"), F.sqrt(F.col("var_m") * F.col("var_r")))).alias("correlation"))
