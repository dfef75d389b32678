"""Gate, publish and table changes on the bundled snapshot, and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricewell import jobs
from pricewell.operators import staging, tables
from pricewell.sources.tables import Warehouse

AS_OF = dt.date(2026, 3, 10)
NOW = dt.datetime(2026, 3, 10, 14, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.001"))


def test_seed_stocks_numbers_new_symbols_in_order(spark, wh):
    seeded = tables.seed_stocks(wh.stocks, wh.listing_seed, NOW)
    top = wh.stocks.agg(F.max("stock_id")).first()[0]
    new = seeded.where(F.col("stock_id") > top).orderBy("stock_id").collect()
    assert [r.symbol for r in new] == sorted(r.symbol for r in new)
    assert [r.stock_id for r in new] == list(range(top + 1, top + 1 + len(new)))
    assert seeded.select("symbol").distinct().count() == seeded.count()
    assert all(r.is_active and r.exchange for r in new)


def test_run_log_is_not_appended_twice(spark, data_dir):
    root = str(data_dir / "sf0.001")
    once = jobs.log_ingestion_runs(spark, root, NOW)
    base = Warehouse(spark, root).ingestion_runs.count()
    graded = jobs.grade_ingestion_runs(spark, root).count()
    assert once.count() == base + graded
    assert once.groupBy("batch_id").count().where("count > 1").count() == 0
    new = once.join(Warehouse(spark, root).ingestion_runs.select("log_id"), "log_id", "left_anti")
    assert new.where("status = 'RUNNING' or run_ended_at is null").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_have_no_python_udfs_and_no_single_partition(spark, data_dir):
    root = str(data_dir / "sf0.001")
    dated = [jobs.stock_metrics, jobs.stage_daily_prices, jobs.hidden_good_revisions, jobs.quarantine_rejected_bars]
    results = {f.__name__: f(spark, root, as_of=AS_OF) for f in dated}
    results |= {f.__name__: f(spark, root) for f in (jobs.late_corrections, jobs.revision_stats_by_symbol)}
    for name, df in results.items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "SinglePartition" not in plan, name


def test_replay_orders_only_the_calendar_in_one_task(spark, data_dir):
    plan = _plan(jobs.replay_load_history(spark, str(data_dir / "sf0.001")))
    assert plan.count("Exchange SinglePartition") == 1


def test_daily_load_rerun_on_its_own_output_changes_nothing(spark, wh, scratch):
    from pricewell.plans import load

    first = os.path.join(scratch, "one")
    second = os.path.join(scratch, "two")
    load.daily_incremental_load(wh.load_requests, wh.bar_downloads, wh.bars_raw, wh.stocks,
                                wh.ingestion_runs, wh.quality_results, first, NOW)
    raw1 = spark.read.parquet(f"{first}/bars_raw")
    log1 = spark.read.parquet(f"{first}/ingestion_runs")
    load.daily_incremental_load(wh.load_requests, wh.bar_downloads, raw1, wh.stocks,
                                log1, wh.quality_results, second, NOW)
    raw2 = spark.read.parquet(f"{second}/bars_raw")
    log2 = spark.read.parquet(f"{second}/ingestion_runs")
    cols = ["id", "symbol", "trade_date", "open", "high", "low", "close", "volume", "source", "batch_id"]
    assert sorted(map(tuple, raw1.select(cols).collect())) == sorted(map(tuple, raw2.select(cols).collect()))
    assert log2.count() == log1.count()
    summary = spark.read.parquet(f"{first}/summary")
    assert summary.count() == wh.load_requests.count()
