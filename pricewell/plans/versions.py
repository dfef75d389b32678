"""The warehouse as each of several runs leaves it, without one copy per run.

A landed bar counts from its own run until the next run that loads the same
bar. So everything that a run sees is a matter of intervals over the runs, which are
numbered from 1 in the order they publish:

* A count, such as the bars that break a quality rule, rises at the start
  of a row's interval and falls at its end. A running sum over the runs gives
  every run's count.
* Metrics change only where a run changes a bar of the same stock, up to 29 rows
  later. They are computed in full for the first run, and again only within
  reach of the changes of each later run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators import metrics, quality, staging, tables
from pricewell.plans.replay import first_point_on_or_after, prices_valid

DAYS_PER_PART = 64
STOCK_DAY = ["stock_id", "trade_date"]
ROW_COUNTS = ("no_null_close", "prices_positive", "high_low_consistent", "orphan_prices")
COUNTS = (*ROW_COUNTS, "no_future_dates", "staged_rows", "fresh_rows", "negative_volumes")


def numbered_runs(requests: DataFrame, order: Column) -> DataFrame:
    """Each request with ``run``: its own number if it publishes, else that of the next one that does.

    ``requests`` has ``publishes``. It has one row per pending request, never bars.
    """
    upto, later = (Window.orderBy("_order").rowsBetween(*ends) for ends in (
        (Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.unboundedFollowing)))
    own = requests.withColumn("_order", order).withColumn("_n", F.when(F.col("publishes"), F.count_if("publishes").over(upto)))
    return own.withColumn("run", F.min("_n").over(later)).drop("_order", "_n")


def bar_versions(newest: DataFrame, landed: DataFrame, runs: DataFrame, stocks: DataFrame, stale_days: int = 5) -> DataFrame:
    """Every state of every bar with the runs that see it: from ``since`` up to but not including ``until``.

    ``newest`` is the landing table before the first run, ``landed`` has the
    rows that each request loaded with its ``run`` and its place in ``at``, and
    ``runs`` has ``run`` and ``as_of`` of those that publish. A bar of an active stock with valid prices
    is staged from ``due``, the first run on or after its date; ``old`` is the first
    run for which it is more than ``stale_days`` old.
    """
    bar = [*staging.BAR_KEY, *tables.OHLCV]
    loaded = tables.latest_per_key(
        landed.where(F.col("run").isNotNull()), [*staging.BAR_KEY, "run"],
        [F.col("at").desc(), F.col("fetched_at").desc(), *[F.col(c).desc_nulls_last() for c in tables.OHLCV]],
    ).select(*bar, "run")
    states = newest.select(*bar, F.lit(0).cast("long").alias("run")).unionByName(loaded)
    until = F.lead("run").over(Window.partitionBy(*staging.BAR_KEY).orderBy("run"))
    states = states.withColumn("until", until).withColumn("since", F.greatest("run", F.lit(1))).drop("run")
    states = states.where(F.col("until").isNull() | (F.col("since") < F.col("until")))

    points = runs.select(F.col("run").alias("arrival"), "as_of")
    days = states.select("trade_date").distinct()
    due = first_point_on_or_after(days, points).withColumnRenamed("first_point", "due")
    after = F.date_add("trade_date", stale_days + 1)
    old = first_point_on_or_after(days.select(after.alias("trade_date")), points).select(
        F.date_sub("trade_date", stale_days + 1).alias("trade_date"), F.col("first_point").alias("old"))
    listed = stocks.groupBy("symbol").agg(F.max(F.when(F.col("is_active"), F.col("stock_id"))).alias("stock_id"), F.lit(True).alias("_known"))
    return (
        states.join(due, "trade_date", "left").join(old, "trade_date", "left").join(listed, "symbol", "left")
        .withColumn("staged_from", F.when(F.col("stock_id").isNotNull() & F.col("due").isNotNull() & prices_valid(), F.greatest("since", "due")))
        .withColumn("staged_from", F.when(F.col("until").isNull() | (F.col("staged_from") < F.col("until")), F.col("staged_from"))))


def running_counts(runs: DataFrame, intervals: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``runs`` with a column per name: how many ``intervals`` (``name``, ``start``, ``end``) hold the run."""
    steps = intervals.where(F.col("end").isNull() | (F.col("start") < F.col("end"))).select("name", F.explode(F.array(
        F.struct(F.col("start").alias("run"), F.lit(1).alias("step")), F.struct(F.col("end").alias("run"), F.lit(-1).alias("step")))).alias("s"))
    sums = steps.where("s.run is not null").groupBy(F.col("s.run").alias("run")).agg(
        *[F.coalesce(F.sum(F.when(F.col("name") == n, F.col("s.step"))), F.lit(0)).alias(n) for n in names])
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.join(sums, "run", "left").withColumns({n: F.sum(F.coalesce(F.col(n), F.lit(0))).over(upto) for n in names})


def state_counts(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per run how many bars break each row rule, are staged, are recent, and are staged with a negative volume."""
    rules = quality.price_predicates(dt.date.max) | {"orphan_prices": F.col("_known").isNull()}
    span = lambda name, holds, start, end: F.when(F.coalesce(holds, F.lit(False)), F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end")))
    since, until, staged = F.col("since"), F.col("until"), F.col("staged_from")
    spans = [span(name, rules[name], since, until) for name in ROW_COUNTS] + [
        span("no_future_dates", F.lit(True), since, F.least(until, F.col("due"))),
        span("staged_rows", staged.isNotNull(), staged, until),
        span("fresh_rows", staged.isNotNull(), staged, F.least(until, F.col("old"))),
        span("negative_volumes", staged.isNotNull() & (F.col("volume") < 0), staged, until)]
    return running_counts(runs, versions.select(F.inline(F.array_compact(F.array(*spans)))), COUNTS)


def metric_versions(versions: DataFrame) -> DataFrame:
    """Every state of every stock and day's metrics: ``since``, ``until`` and the values.

    A day that no run changes and that lies 30 such days or more from every change of its stock
    keeps the metrics of the first run.
    """
    staged = versions.where("staged_from is not null").select(
        *STOCK_DAY, "close", F.coalesce("volume", F.lit(0).cast("bigint")).alias("volume"), "staged_from", "until")
    first = metrics.with_metrics(staged.where("staged_from = 1")).select(*STOCK_DAY, F.lit(1).cast("long").alias("run"), *tables.METRIC_VALUES)

    # Days staged for all runs bound the reach of a change: 30 of them on each side are enough.
    steady = staged.withColumn("steady", F.expr("if(staged_from = 1 and until is null, trade_date, null)"))
    reach = steady.selectExpr(
        *STOCK_DAY, "staged_from", "until",
        f"lag(steady, {metrics.LONG_FRAME}) ignore nulls over (partition by stock_id order by trade_date) as low",
        f"lead(steady, {metrics.LONG_FRAME}) ignore nulls over (partition by stock_id order by trade_date) as high")
    changes = reach.select(*STOCK_DAY, "low", "high", F.explode(F.array("staged_from", "until")).alias("run")).where("run > 1")
    never, always = (F.lit(d) for d in (dt.date(1000, 1, 1), dt.date(9999, 12, 31)))
    spans = changes.groupBy("stock_id", "run").agg(
        F.min("trade_date").alias("changed"), F.min(F.coalesce("low", never)).alias("low"), F.max(F.coalesce("high", always)).alias("high"))

    part = lambda day: F.floor(F.unix_date(day) / DAYS_PER_PART)
    ends = staged.groupBy("stock_id").agg(F.min("trade_date").alias("oldest"), F.max("trade_date").alias("newest"))
    spans = spans.join(ends, "stock_id").withColumn("part", F.explode(F.sequence(
        part(F.greatest("low", "oldest")), part(F.least("high", "newest")))))
    seen = (F.col("trade_date").between(F.col("low"), F.col("high")) & (F.col("staged_from") <= F.col("run"))
            & (F.col("until").isNull() | (F.col("run") < F.col("until"))))
    slices = staged.withColumn("part", part(F.col("trade_date"))).join(spans.drop("oldest", "newest"), ["stock_id", "part"]).where(seen)
    again = metrics.with_metrics(slices.select(*STOCK_DAY, "close", "volume", "run", "changed"), ["stock_id", "run"])
    again = again.where("trade_date >= changed").select(*first.columns)

    # A day that a run removes ends its last metrics; where the run staged another bar, that one counts.
    removed = staged.where("until is not null").select(*STOCK_DAY, F.col("until").alias("run"))
    removed = removed.join(again, [*STOCK_DAY, "run"], "left_anti")
    states = first.unionByName(again).unionByName(removed, allowMissingColumns=True)
    next_run = F.lead("run").over(Window.partitionBy(*STOCK_DAY).orderBy("run"))
    return states.withColumn("until", next_run).withColumnRenamed("run", "since").where(F.col("close").isNotNull())


def last_published(states: DataFrame, since: str, publishing: DataFrame) -> DataFrame:
    """Per stock and day the newest of its ``states`` that a run of ``publishing`` (``run``, ``last``) saw.

    ``last`` is the newest publishing run up to ``run``. Publishing never deletes.
    """
    newest = publishing.agg(F.max("last").alias("_newest"))
    before = publishing.select((F.col("run") + 1).alias("until"), "last")
    shown = F.coalesce(F.when(F.col("until").isNull(), F.col("_newest")).otherwise(F.col("last")), F.lit(0)) >= F.col(since)
    seen = states.crossJoin(newest).join(before, "until", "left").where(shown).drop("_newest", "last")
    return tables.latest_per_key(seen, STOCK_DAY, [F.col(since).desc()])
