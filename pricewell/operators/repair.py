"""Finding what to load again, and what a load would change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators import staging
from pricewell.operators.ingest import BACKFILL_DAYS
from pricewell.operators.reports import ranked
from pricewell.operators.tables import METRIC_VALUES
from pricewell.plans.replay import first_point_on_or_after


def plan_repair_loads(raw: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """The date ranges to load again so that every active stock has a bar on every trading day.

    A trading day is a weekday on which any stock is staged. One row per run
    of trading days that a stock lacks, from its first staged date (or from a year
    before ``as_of`` if it has none); ``landed_days`` of them were delivered but rejected.

    Trading days are numbered, so a hole is a jump in the numbers between
    two neighbouring bars of a stock. Days without bars are never listed.
    """
    newest = staging.dedupe_latest(staging.resolve_stock_ids(raw, stocks)).select(
        "stock_id", "trade_date", staging.is_valid_bar(as_of).alias("staged"))
    weekday = F.weekday("trade_date") < 5
    days = ranked(newest.where(F.col("staged") & weekday).select("trade_date").distinct(), [F.col("trade_date")], "day").select(
        "trade_date", F.col("day").cast("long").alias("day"))

    active = staging.active_stocks(stocks)
    begins = active.join(newest.where("staged").groupBy("stock_id").agg(F.min("trade_date").alias("trade_date")), "stock_id", "left").select(
        "stock_id", F.coalesce("trade_date", F.date_sub(F.lit(as_of), BACKFILL_DAYS)).alias("trade_date"))
    numbers = first_point_on_or_after(begins, days.select(F.col("day").alias("arrival"), F.col("trade_date").alias("as_of")))
    held = lambda df, day: df.select("stock_id", day.alias("day"), F.lit(True).alias("staged"))
    before = held(begins.join(numbers, "trade_date").where("first_point is not null"), F.col("first_point") - 1)
    after = held(active.crossJoin(days.agg(F.max("day").alias("last")).where("last is not null")), F.col("last") + 1)
    bars = newest.join(days, "trade_date").select("stock_id", "day", "staged").unionByName(before).unionByName(after)

    # Rejected bars count for the hole after the last staged day before them.
    upto = Window.partitionBy("stock_id").orderBy("day", "staged").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holes = (
        bars.withColumn("left", F.last(F.when(F.col("staged"), F.col("day")), ignorenulls=True).over(upto)).where("left is not null")
        .groupBy("stock_id", "left").agg(F.count_if(~F.col("staged")).alias("landed_days"))
        .withColumn("right", F.lead("left").over(Window.partitionBy("stock_id").orderBy("left")))
        .where("right - left > 1"))
    found = holes
    for name, day in (("start_date", F.col("left") + 1), ("end_date", F.col("right") - 1)):
        found = found.withColumn("_day", day).join(days.select(F.col("day").alias("_day"), F.col("trade_date").alias(name)), "_day").drop("_day")
    return found.join(active, "stock_id").select(
        "stock_id", "start_date", "symbol", "end_date", (F.col("right") - F.col("left") - 1).alias("missing_days"), "landed_days")


def metrics_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose metrics differ between two states of the metrics table; two nulls are equal.

    ``change`` is ``added``, ``removed``, ``corrected`` (another close) or
    ``restated`` (the same close, but another volume or day reaches it).
    """
    key = ["stock_id", "trade_date"]
    side = lambda df, name: df.select(*key, F.struct(*METRIC_VALUES).alias(name))
    both = side(before, "old").join(side(after, "new"), key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old.close").eqNullSafe(F.col("new.close")), "restated").otherwise("corrected"))
    return both.select(*key, change.alias("change"), *[
        F.col(f"{side}.{column}").alias(f"{side}_{name}")
        for column, name in (("close", "close"), ("daily_return", "return")) for side in ("old", "new")])
