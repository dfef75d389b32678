"""Staging, the gate's rules, sector means and watch requests on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricewell.operators import metrics, quality, reports, staging, tables
from pricewell.schemas import BARS_RAW, STOCKS, WATCH_ENTRIES, WATCH_REQUESTS

AS_OF = dt.date(2026, 3, 10)
T0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def bar(number, symbol="AAA", day=9, prices=(10, 12, 9, 11), volume=5, hour=0):
    values = [None if p is None else Decimal(p) for p in prices]
    return (number, symbol, dt.date(2026, 3, day), *values, volume, "feed_a", T0 + dt.timedelta(hours=hour), "b1")


@pytest.fixture(scope="module")
def stocks(spark):
    return spark.createDataFrame([
        (1, "AAA", "A", "Metals", "NSE", True, T0), (2, "BBB", "B", "Metals", "NSE", True, T0),
        (3, "CCC", "C", None, "NSE", True, T0), (4, "OLD", "O", "Metals", "NSE", False, T0),
    ], STOCKS)


def failures(spark, stocks, rows):
    """Failed records of the rules that do not pass."""
    raw = spark.createDataFrame(rows, BARS_RAW)
    staged = staging.stage_daily_prices(raw, stocks, AS_OF)
    results = quality.evaluate_rules(raw, stocks, staged, metrics.stock_metrics(staged), AS_OF).collect()
    assert [r.check_name for r in results] == [rule.name for rule in quality.RULES]
    return {r.check_name: r.failed_records for r in results if not r.passed}


GOOD = bar(1)
CASES = {
    "all pass": ([GOOD], {}),
    "no rows": ([], {"warehouse_not_empty": 1, "metrics_not_empty": 1}),
    "landed three times, one key": ([GOOD, bar(2, hour=1), bar(3, hour=2)], {"no_duplicate_prices": 1}),
    "missing close": ([GOOD, bar(2, "BBB", prices=(10, 12, 9, None))], {"no_null_close": 1}),
    "zero low": ([GOOD, bar(2, "BBB", prices=(10, 12, 0, 11))], {"prices_positive": 1}),
    "close above high": ([GOOD, bar(2, "BBB", prices=(10, 12, 9, 13))], {"high_low_consistent": 1}),
    "dated today and tomorrow": ([bar(1, day=10), bar(2, day=11)], {"no_future_dates": 1}),
    "unknown and inactive symbols": ([GOOD, bar(2, "ZZZ"), bar(3, "OLD")], {"orphan_prices": 1}),
    "a rise of 40 percent": ([bar(1, day=6, prices=(10, 10, 10, 10)), bar(2, prices=(14, 14, 14, 14))], {}),
    "a rise beyond 40 percent": ([bar(1, day=6, prices=(10, 10, 10, 10)), bar(2, prices=(15, 15, 15, 15))], {"extreme_daily_move": 1}),
    "five days old": ([bar(1, day=5)], {}),
    "six days old": ([bar(1, day=4)], {"data_freshness": 1}),
    "only the newest landing counts": ([bar(1, prices=(0, 0, 0, None)), bar(2, hour=1)], {"no_duplicate_prices": 1}),
}


@pytest.mark.parametrize("case", CASES)
def test_gate_rules(spark, stocks, case):
    rows, expected = CASES[case]
    assert failures(spark, stocks, rows) == expected


def test_newest_landing_wins_then_greater_id(spark):
    raw = spark.createDataFrame([bar(5, hour=1), bar(6, hour=1), bar(9), bar(1, day=8), bar(1, day=8)], BARS_RAW)
    assert sorted(r.id for r in staging.dedupe_latest(raw).collect()) == [1, 6]


def test_staging_keeps_valid_newest_bars_of_active_stocks(spark, stocks):
    raw = spark.createDataFrame([
        bar(1, volume=None), bar(2, day=8), bar(3, day=8, prices=(10, 8, 9, 10), hour=1), bar(4, "OLD"), bar(5, "aaa"), bar(6, day=11),
    ], BARS_RAW)
    rows = staging.stage_daily_prices(raw, stocks, AS_OF).collect()
    assert [(r.stock_id, r.trade_date.day, r.volume) for r in rows] == [(1, 9, 0)]


def test_sector_mean_of_latest_returns(spark, stocks):
    flat = lambda number, symbol, day, price: bar(number, symbol, day, (price,) * 4)
    raw = spark.createDataFrame([
        flat(1, "AAA", 5, 10), flat(2, "AAA", 6, 11), flat(3, "BBB", 5, 10), flat(4, "BBB", 9, 13), flat(5, "CCC", 9, 7),
    ], BARS_RAW)
    found = reports.sector_summary(stocks, metrics.stock_metrics(staging.stage_daily_prices(raw, stocks, AS_OF))).collect()
    ranked = sorted((r["rank"], r.stock_count, r.avg_daily_return) for r in found)
    assert ranked == [(1, 2, Decimal("20.0000")), (2, 1, None)]


def test_bulk_watch_requests(spark, stocks):
    watch = spark.createDataFrame([(1, 1, T0)], WATCH_ENTRIES)
    typed = [(1, 1, "add", " aaa", T0), (2, 1, "add", "BBB", T0), (3, 1, "add", "bbb", T0), (4, 1, "add", "", T0),
             (5, 1, "remove", "AAA", T0), (6, 1, "remove", "AAA", T0), (7, 2, "remove", "AAA", T0)]
    requests = spark.createDataFrame(typed, WATCH_REQUESTS)
    added, report = tables.watchlist_add(watch, requests, stocks)
    assert {r.request_seq: r.outcome for r in report.collect()} == {1: "already_present", 2: "added", 3: "already_present", 4: "unknown"}
    assert sorted((r.user_id, r.stock_id) for r in added.collect()) == [(1, 1), (1, 2)]
    left, report = tables.watchlist_remove(watch, requests, stocks)
    assert {r.request_seq: r.outcome for r in report.collect()} == {5: "removed", 6: "not_found", 7: "not_found"}
    assert left.count() == 0
