"""Audits of the landing history: late corrections, revisions and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.columns import utc_date
from pricewell.functions.ordering import HOT_ROWS, find_hot_keys, with_previous
from pricewell.operators.reports import sector_name

BAR_KEY = ["symbol", "trade_date"]


def landings_in_order(raw: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Distinct landings (copies once) with their place in their bar's history.

    Adds ``is_revision`` (an earlier landing of the same bar exists) and
    ``prev_close`` (the close of the landing just before). Copies are
    dropped by id with map-side combining, so a huge group of copies is
    reduced before it moves; bars landed more than ``hot_rows`` times are
    split across tasks instead of ordered in one.
    """
    distinct = raw.dropDuplicates(["id"])
    hot = find_hot_keys(raw, BAR_KEY, hot_rows)
    ordered = with_previous(distinct, BAR_KEY, ["ingested_at", "id"], ["id", "close"], hot)
    return ordered.withColumn("is_revision", F.col("prev_id").isNotNull()).drop("prev_id")


def late_corrections(raw: DataFrame, window_days: int = 7, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Landings that arrived more than ``window_days`` after their trade date.

    Such a landing lies outside the incremental reload window, so it only
    reaches the warehouse through an explicit backfill.
    """
    lag_days = F.datediff(utc_date("ingested_at"), F.col("trade_date")).cast("int")
    landings = landings_in_order(raw, hot_rows).withColumn("lag_days", lag_days)
    changed = F.col("is_revision") & ~F.col("close").eqNullSafe(F.col("prev_close"))
    return landings.where(F.col("lag_days") > window_days).select(
        "id", "symbol", "trade_date", "ingested_at", "lag_days", "is_revision", changed.alias("changed_close")
    )


def revision_stats_by_symbol(raw: DataFrame) -> DataFrame:
    """Per landed symbol: bars, landings, revised bars and bars whose newest
    close differs from the first landed close."""
    order = F.struct("ingested_at", "id")
    per_bar = raw.groupBy(*BAR_KEY).agg(
        F.count_distinct("id").alias("ids"),
        F.max_by("close", order).alias("newest_close"),
        F.min_by("close", order).alias("first_close"),
    )
    return per_bar.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("ids").cast("bigint").alias("landings"),
        F.count_if(F.col("ids") >= 2).cast("bigint").alias("revised_bars"),
        F.count_if(~F.col("newest_close").eqNullSafe(F.col("first_close"))).cast("bigint").alias("changed_bars"),
    )


def approx_return_quantiles(metrics: DataFrame, stocks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of daily returns per sector.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one partial aggregate per task and a small merge; its rank error is at
    most ``n / accuracy``.
    """
    sectors = stocks.select("stock_id", sector_name().alias("sector"))
    returns = metrics.where(F.col("daily_return").isNotNull()).join(sectors, "stock_id", "inner")
    q = F.percentile_approx("daily_return", [0.01, 0.5, 0.99], accuracy)
    return returns.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sector", "n",
        *[F.col("q")[i].cast("decimal(10,4)").alias(name) for i, name in enumerate(("p01", "p50", "p99"))],
    )


def approx_distinct_symbols_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trade date: estimated distinct symbols (HyperLogLog++) and exact landings."""
    return raw.groupBy("trade_date").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est"),
        F.count(F.lit(1)).alias("landings"),
    )
