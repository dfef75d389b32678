"""The daily load against requests that run one after another, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from pricewell.plans.load import daily_incremental_load
from pricewell.schemas import TABLES

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 6, 20, tzinfo=UTC)


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 15, tzinfo=UTC)


def bar(batch, day, close, volume, fetched):
    low, high = str(float(close) - 1), str(float(close) + 1)
    return (batch, "AAA", f"2026-03-{day:02d}", close, high, low, close, volume, at(fetched))


# The second run breaks the range of 3 March and lands a negative volume on 4 March, which the third run mends.
DOWNLOADS = [
    bar("b1", 3, "10", "5", 3),
    ("b2", "AAA", "2026-03-03", "10", "1", "9", "10", "5", at(4)), bar("b2", 4, "20", "-7", 4),
    bar("b3", 4, "21", "7", 5), bar("b3", 5, "22", "8", 5),
]
REQUESTS = [(f"r{i}", f"b{i}", at(i + 2), None, None, "AAA") for i in (1, 2, 3)]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("load") / "out")
    frame = lambda name, rows: spark.createDataFrame(rows, TABLES[name])
    landed = (1, "AAA", dt.date(2026, 3, 2), *map(Decimal, (8, 9, 7, 8)), 4, "feed_a", at(2), "b0")
    stocks = frame("stocks", [(1, "AAA", "A", "X", "NSE", True, at(1))])
    daily_incremental_load(frame("load_requests", REQUESTS), frame("bar_downloads", DOWNLOADS), frame("bars_raw", [landed]), stocks,
                           frame("ingestion_runs", []), frame("quality_results", []), out, NOW)
    return out


def test_a_refused_publish_is_recorded_and_later_requests_publish(spark, loaded):
    refused = spark.read.parquet(f"{loaded}/refused_publishes").collect()
    assert [tuple(r) for r in refused] == [("r2", "b2", "volume_nonnegative", 1)]
    prices = spark.read.parquet(f"{loaded}/daily_prices").orderBy("trade_date").collect()
    # 3 March was published by the first request and keeps its price after its bar turned bad.
    assert [(r.trade_date.day, int(r.close), r.volume) for r in prices] == [(2, 8, 4), (3, 10, 5), (4, 21, 7), (5, 22, 8)]


def test_published_metrics_are_those_of_the_run_that_published_the_day(spark, loaded):
    rows = spark.read.parquet(f"{loaded}/stock_metrics").orderBy("trade_date").collect()
    # The return of 4 March follows 2 March, since 3 March is not staged when 4 March is published.
    assert [r.daily_return for r in rows] == [None, Decimal("25.0000"), Decimal("162.5000"), Decimal("4.7619")]


def test_each_gate_sees_the_state_that_its_request_left(spark, loaded):
    log = spark.read.parquet(f"{loaded}/quality_results").collect()
    failed = {(r.batch_id, r.check_name): r.failed_records for r in log if not r.passed}
    assert len(log) == 30
    assert failed == {
        ("b2", "high_low_consistent"): 1, ("b2", "extreme_daily_move"): 1,
        ("b3", "high_low_consistent"): 1, ("b3", "extreme_daily_move"): 1,
    }


def test_without_a_publishing_request_nothing_is_published(spark, tmp_path):
    frame = lambda name, rows: spark.createDataFrame(rows, TABLES[name])
    stocks = frame("stocks", [(1, "AAA", "A", "X", "NSE", True, at(1))])
    out = str(tmp_path / "out")
    daily_incremental_load(frame("load_requests", REQUESTS[1:2]), frame("bar_downloads", DOWNLOADS), frame("bars_raw", []), stocks,
                           frame("ingestion_runs", []), frame("quality_results", []), out, NOW)
    assert not os.path.exists(f"{out}/daily_prices") and not os.path.exists(f"{out}/stock_metrics")
