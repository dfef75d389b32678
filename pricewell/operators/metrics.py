"""Trailing metrics of each stock's staged daily series.

Frames count staged rows, never calendar days: a weekend or a rejected bar
is simply skipped, so a return can span a gap. Each stock's series is
independent of every other stock, and its length is bounded by the number
of trading days, so partitioning the windows by stock never builds a group
larger than one stock's calendar.

All metrics are exact decimal arithmetic rounded half away from zero once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import exact_mean
from pricewell.schemas import PERCENT, PRICE

SHORT_FRAME = 7
LONG_FRAME = 30

METRIC_COLUMNS = (
    "stock_id", "symbol", "trade_date", "close", "daily_return",
    "moving_avg_7d", "moving_avg_30d", "volatility_7d", "volume_avg_7d",
)


def series_window(key: str | list[str] = "stock_id") -> Window:
    return Window.partitionBy(key).orderBy("trade_date")


def percent_change(close: Column, prev: Column) -> Column:
    """(close - prev) / prev * 100 rounded to 4 places; NULL without a usable prev.

    The numerator is scaled first so the decimal quotient keeps 19 places,
    far more than a tie at the fifth place could need.
    """
    ratio = (close - prev) * F.lit(100).cast("decimal(3,0)") / prev
    return F.when(prev.isNotNull() & (prev != 0), F.round(ratio, 4)).cast(PERCENT)


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(total: str, rows: int, w: Window) -> Column:
    """Sum over the current and up to ``rows - 1`` earlier rows, from a running total.

    The running total differenced with its value ``rows`` rows back gives
    the trailing sum in one pass, where a sliding frame would re-add every
    row of the frame on each row. Decimal sums are exact, so the difference
    is too.
    """
    return F.col(total) - F.coalesce(F.lag(F.col(total), rows).over(w), F.lit(0))


def with_rounded_stddev_4dp(df: DataFrame, n: str, s1: str, s2: str, out: str) -> DataFrame:
    """Add ``out``: the sample standard deviation from the count, sum and sum
    of squares of values in units of 0.0001, rounded half away from zero to
    4 places; NULL with fewer than two values.

    The variance is the exact fraction (n * s2 - s1^2) / (n * (n - 1)); a
    double square root gives a candidate k in units, and exact integer
    comparisons move k to the correctly rounded value, so ties and
    near-ties round like exact arithmetic. The intermediate values are
    columns so each is computed once per row.
    """
    cnt = F.col(n).cast("decimal(20,0)")
    step = (
        df.withColumn("_sd_dev4", (cnt * F.col(s2) - F.col(s1) * F.col(s1)) * F.lit(4))
        .withColumn("_sd_den", cnt * (cnt - F.lit(1)))
        .withColumn("_sd_k", F.round(F.sqrt(F.try_divide(
            F.col("_sd_dev4").cast("double"), F.col("_sd_den").cast("double") * 4))).cast("decimal(20,0)"))
    )
    k, den, dev4 = F.col("_sd_k"), F.col("_sd_den"), F.col("_sd_dev4")
    up = (k * 2 + 1) * (k * 2 + 1) * den <= dev4
    down = (k > 0) & ((k * 2 - 1) * (k * 2 - 1) * den > dev4)
    rounded = F.when(up, k + 1).when(down, k - 1).otherwise(k)
    return step.withColumn(out, F.when(cnt >= 2, (rounded / F.lit(10000)).cast(PERCENT))).drop(
        "_sd_dev4", "_sd_den", "_sd_k"
    )


def with_returns(prices: DataFrame, key: str | list[str] = "stock_id") -> DataFrame:
    """Add ``prev_trade_date``, ``prev_close`` and ``daily_return``."""
    w = series_window(key)
    return (
        prices.withColumn("prev_trade_date", F.lag("trade_date").over(w))
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn("daily_return", percent_change(F.col("close"), F.col("prev_close")))
    )


def with_metrics(prices: DataFrame, key: str | list[str] = "stock_id",
                 short: int = SHORT_FRAME, long: int = LONG_FRAME) -> DataFrame:
    """Add the five trailing metrics to a staged price series.

    All windows share one partitioning and ordering, so the computation
    costs a single shuffle and sort by stock. The expressions are grouped
    into three passes (running totals; their trailing differences and the
    return totals; the return frames), and each frame is a running total
    read twice, so the cost does not grow with the frame length.
    """
    w = series_window(key)
    base = [c for c in prices.columns]
    first = prices.select(
        *base,
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        F.lag("close").over(w).alias("prev_close"),
        F.row_number().over(w).alias("_pos"),
        F.sum("close").over(running(w)).alias("_cc"),
        F.sum(F.col("volume").cast("decimal(20,0)")).over(running(w)).alias("_cv"),
    ).withColumn("daily_return", percent_change(F.col("close"), F.col("prev_close")))
    units = (F.col("daily_return") * F.lit(10000)).cast("decimal(20,0)")
    second = first.select(
        "*",
        trailing("_cc", short, w).alias("_c7"),
        trailing("_cc", long, w).alias("_c30"),
        trailing("_cv", short, w).alias("_v7"),
        F.sum(F.when(units.isNotNull(), 1).otherwise(0)).over(running(w)).alias("_rn"),
        F.sum(units).over(running(w)).alias("_r1"),
        F.sum(units * units).over(running(w)).alias("_r2"),
    )
    third = second.select(
        "*",
        trailing("_rn", short, w).alias("_n"),
        trailing("_r1", short, w).alias("_s1"),
        trailing("_r2", short, w).alias("_s2"),
    )
    n_short = F.least(F.col("_pos"), F.lit(short))
    n_long = F.least(F.col("_pos"), F.lit(long))
    means = third.select(
        *base, "prev_trade_date", "prev_close", "daily_return", "_n", "_s1", "_s2",
        exact_mean(F.col("_c7"), n_short, 4, PRICE).alias("moving_avg_7d"),
        exact_mean(F.col("_c30"), n_long, 4, PRICE).alias("moving_avg_30d"),
        exact_mean(F.col("_v7"), n_short, 0, "bigint").alias("volume_avg_7d"),
    )
    return with_rounded_stddev_4dp(means, "_n", "_s1", "_s2", "volatility_7d").drop("_n", "_s1", "_s2")


def stock_metrics(staged: DataFrame) -> DataFrame:
    """One row per staged bar with close and the five trailing metrics."""
    return with_metrics(staged).select(*METRIC_COLUMNS)


def latest_per_stock(metrics: DataFrame, key: str = "stock_id") -> DataFrame:
    """Each stock's row at its own newest trade date.

    Planned as a grouped top-1 with a partial limit before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("trade_date").desc())
    return metrics.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def extreme_moves_detail(staged: DataFrame, stocks: DataFrame | None = None, pct: float = 40.0) -> DataFrame:
    """Metric rows whose absolute daily return exceeds ``pct``, with the two closes behind each."""
    moves = with_returns(staged).where(F.abs(F.col("daily_return")) > F.lit(pct).cast(PERCENT))
    return moves.select(
        "stock_id", "symbol", "trade_date", "close", "prev_trade_date", "prev_close", "daily_return"
    )
