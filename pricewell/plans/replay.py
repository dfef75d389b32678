"""What the published warehouse holds after a sequence of loads and publishes.

Publishing never deletes: after every load the staged set is upserted into
the warehouse, so a day published once keeps its value even when a later
revision of it is invalid. Replaying the sequence one load at a time would
take one Spark job per load. Instead the outcome is computed per bar key:

* A landing is visible ("newest") from the moment it arrives until a landing
  that sorts after it arrives. Only landings newer than every earlier
  arrival ever become visible; they are the key's records.
* A record is published at some point iff its prices are valid, its stock
  is active, and a publish point inside its visibility interval has
  ``as_of >= trade_date``. Because ``as_of`` never decreases along the
  sequence, that holds exactly when the first publish point dated on or
  after the trade date comes before the next record arrives (and, when not
  every load publishes, some publish point falls inside the interval).
* The warehouse keeps the latest published record of each key.

Everything is a window per bar key (split across tasks for a bar landed a
huge number of times) plus lookups in tables bounded by the calendar (one
row per date), so the cost is that of a few shuffles whatever the number of
loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.ordering import HOT_ROWS, find_hot_keys, with_max_before, with_previous
from pricewell.operators.staging import BAR_KEY, active_stocks

OHLCV = ["open", "high", "low", "close", "volume"]


def prices_valid() -> Column:
    """The validity rules of staging except the date, which depends on the publish point."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    ok = (o > 0) & (h > 0) & (l > 0) & (c > 0) & (h >= l) & o.between(l, h) & c.between(l, h)
    return F.coalesce(ok, F.lit(False))


def first_point_on_or_after(dates: DataFrame, points: DataFrame) -> DataFrame:
    """For each ``trade_date``, the earliest publish point whose ``as_of`` is on or after it.

    ``points`` has ``arrival`` and ``as_of``. Both inputs are reduced to one
    row per date first, so the ordered scan runs over a table bounded by the
    calendar, not by the number of bars or loads.
    """
    per_day = points.groupBy(F.col("as_of").alias("day")).agg(F.min("arrival").alias("first"))
    asked = dates.select(F.col("trade_date").alias("day")).distinct().withColumn("first", F.lit(None).cast(per_day.schema["first"].dataType))
    both = per_day.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
    later = Window.orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("first_point", F.min("first").over(later))
        .where(F.col("_asked"))
        .select(F.col("day").alias("trade_date"), "first_point")
    )


def next_point_at_or_after(arrivals: DataFrame, points: DataFrame) -> DataFrame:
    """For each landing arrival, the first publish point at or after it.

    Runs over one row per load, the size of the run log, never over bars.
    """
    a = arrivals.select("arrival").distinct().withColumn("_point", F.lit(False))
    p = points.select("arrival").distinct().withColumn("_point", F.lit(True))
    both = a.unionByName(p)
    later = Window.orderBy(F.col("arrival").desc(), F.col("_point").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("next_point", F.min(F.when(F.col("_point"), F.col("arrival"))).over(later))
        .where(~F.col("_point"))
        .select("arrival", "next_point")
    )


def replay_published(landings: DataFrame, dates: DataFrame, points: DataFrame, stocks: DataFrame,
                     every_load_publishes: bool = True, hot: DataFrame | None = None) -> DataFrame:
    """The published daily prices after replaying loads and publishes in order.

    ``landings`` has the bar key, OHLCV, ``arrival`` (the position of its
    load in the sequence) and ``rank`` (the order staging uses to pick the
    newest revision). ``dates`` holds every ``trade_date`` among them, best
    read from where it costs least. ``points`` has one row per publish with
    ``arrival`` and ``as_of``. Returns one row per (stock_id, trade_date) ever
    published, with the values it was last published with. Bar keys in
    ``hot`` (see ``functions.ordering.find_hot_keys``) are split across tasks.
    """
    key = list(BAR_KEY)
    order = ["arrival", "rank"]
    records = with_max_before(landings, key, order, "rank", "_best_before", hot).where(
        F.col("_best_before").isNull() | (F.col("rank") > F.col("_best_before"))
    )
    records = with_previous(records, key, order, ["arrival"], hot, prefix="_next_", descending=True)
    # A record that a newer row of its own load replaces is never visible.
    records = records.withColumnRenamed("_next_arrival", "next_arrival").where(
        F.col("next_arrival").isNull() | (F.col("arrival") < F.col("next_arrival"))
    )

    first = first_point_on_or_after(dates, points)
    records = records.join(F.broadcast(first), "trade_date", "left")  # one row per calendar day
    due = F.col("first_point").isNotNull() & (
        F.col("next_arrival").isNull() | (F.col("first_point") < F.col("next_arrival"))
    )
    if not every_load_publishes:
        nxt = next_point_at_or_after(records.select("arrival"), points)
        records = records.join(nxt, "arrival", "left")
        due = due & F.col("next_point").isNotNull() & (
            F.col("next_arrival").isNull() | (F.col("next_point") < F.col("next_arrival"))
        )

    published = records.where(due & prices_valid())
    latest = published.groupBy(*key).agg(
        F.max_by(F.struct(*OHLCV), F.col("arrival")).alias("v")
    )
    return latest.join(active_stocks(stocks), "symbol", "inner").select(
        "stock_id", "trade_date", "v.open", "v.high", "v.low", "v.close",
        F.coalesce(F.col("v.volume"), F.lit(0).cast("bigint")).alias("volume"),
    )


def landing_batches(raw: DataFrame) -> DataFrame:
    """Each batch's position, ``arrival``: smallest ingested_at, then batch_id."""
    batches = raw.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(F.min("ingested_at").alias("_first"))
    return batches.select("batch_id", F.struct(F.col("_first").alias("at"), F.col("batch_id").alias("batch")).alias("arrival"))


def replay_load_history(raw: DataFrame, stocks: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Rebuild the published daily prices by replaying every landed batch in order.

    Each batch is landed and then published with ``as_of`` = the UTC date of
    its first landing; staging picks the newest revision by ``ingested_at``
    then ``id``.
    """
    from pricewell.functions.columns import utc_date

    batches = landing_batches(raw)
    landed = raw.join(batches, "batch_id").withColumn("rank", F.struct("ingested_at", "id"))
    points = batches.select("arrival", utc_date(F.col("arrival.at")).alias("as_of"))
    hot = find_hot_keys(raw, list(BAR_KEY), hot_rows)
    return replay_published(landed.select(*BAR_KEY, *OHLCV, "arrival", "rank"), raw.select("trade_date"), points, stocks, hot=hot)
