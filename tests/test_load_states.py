"""States kept as intervals over the requests, against one full copy of the landing table per request."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewell.operators import metrics, quality, staging, tables
from pricewell.plans import load
from pricewell.session import materialize
from pricewell.sources.tables import Warehouse

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_dir):
    """The bundled load, and the landing table after each request that did not fail."""
    wh = Warehouse(spark, str(data_dir / request.param))
    outcome = load.run_requests(wh.load_requests, wh.bar_downloads, wh.bars_raw, wh.stocks)
    summary = materialize(outcome.summary)
    states = load.states_after_requests(outcome, summary, wh.load_requests, wh.stocks)
    order = F.struct("requested_at", "request_id")
    runs = states.runs.join(wh.load_requests.select("request_id", order.alias("at")), "request_id").select("request_id", "run", "as_of", "at")
    stored = outcome.newest.select(*staging.BAR_KEY, *tables.OHLCV, F.lit(EPOCH).alias("fetched_at"),
                                   F.struct(F.lit(EPOCH).alias("requested_at"), F.lit("").alias("request_id")).alias("since"))
    every = stored.unionByName(outcome.landed.select(*staging.BAR_KEY, *tables.OHLCV, "fetched_at", order.alias("since")))
    seen = every.join(runs, F.col("since") <= F.col("at"))
    newest = Window.partitionBy("run", *staging.BAR_KEY).orderBy(
        F.col("since").desc(), F.col("fetched_at").desc(), *[F.col(c).desc_nulls_last() for c in tables.OHLCV])
    copies = materialize(seen.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "since", "at"))
    return wh, states, runs.collect(), copies


def staged_copy(copies, wh, run):
    one = copies.where(F.col("run") == run.run)
    staged = staging.valid_bars(staging.resolve_stock_ids(one, wh.stocks), run.as_of)
    return one, staged.withColumn("volume", F.coalesce("volume", F.lit(0).cast("bigint")))


def test_each_gate_equals_the_gate_on_a_full_copy(spark, loaded):
    wh, states, runs, copies = loaded
    got = {(r.request_id, r.check_name): r.failed_records for r in quality.rules_per_run(states.runs).collect()}
    want = {}
    for run in runs:
        one, staged = staged_copy(copies, wh, run)
        rules = quality.evaluate_rules(one.withColumns({"ingested_at": "fetched_at", "id": F.lit(1)}), wh.stocks, staged,
                                       metrics.stock_metrics(staged), run.as_of)
        want |= {(run.request_id, r.check_name): r.failed_records for r in rules.collect()}
    assert got == want and len(got) == 10 * len(runs) > 0


def test_published_metrics_equal_those_of_full_copies_upserted_in_order(spark, loaded):
    wh, states, runs, copies = loaded
    got = load.versions.last_published(states.metrics, "since", states.runs.select("run", F.col("run").alias("last")))
    want = {}
    for run in sorted(runs, key=lambda r: r.run):
        _, staged = staged_copy(copies, wh, run)
        want |= {tuple(r)[:2]: tuple(r)[2:] for r in metrics.stock_metrics(staged).select("stock_id", "trade_date", *tables.METRIC_VALUES).collect()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in got.select("stock_id", "trade_date", *tables.METRIC_VALUES).collect()}
    assert found == want
