"""Repair plans, load differences, gates by hand and the order of batches, on rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricewell.operators import repair, runs, tables
from pricewell.schemas import BAR_DOWNLOADS, BARS_RAW, INGESTION_RUNS, STOCKS
from pricewell.streaming import downloads as streams

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 13, 20, tzinfo=UTC)
AS_OF = dt.date(2026, 3, 13)


def bars(spark, by_symbol):
    """Bars on the given days of March 2026, whose 1st is a Sunday; a negative day has a bad price."""
    rows = [(n, symbol, dt.date(2026, 3, abs(day)), *[Decimal(-1 if day < 0 else 5)] * 4, 1, "feed_a", NOW, "b")
            for symbol, days in by_symbol.items() for n, day in enumerate(days)]
    return spark.createDataFrame(rows, BARS_RAW)


def stocks(spark, *symbols, inactive=()):
    return spark.createDataFrame([(i, s, s, "X", "NSE", s not in inactive, NOW) for i, s in enumerate(symbols, 1)], STOCKS)


def test_holes_become_the_ranges_to_reload(spark):
    raw = bars(spark, {
        "ALL": [2, 3, 4, 5, 6, 9, 10, 12], "A": [3, -4, 9, 10, 12], "B": [-2, -3, 7, 10], "OFF": [2, 12]})
    plan = repair.plan_repair_loads(raw, stocks(spark, "ALL", "A", "B", "NEW", "OFF", inactive=["OFF"]), AS_OF)
    day = lambda n: dt.date(2026, 3, n)
    # The 11th is a holiday. B starts on a Saturday, so what was rejected before doesn't count.
    assert sorted((r.symbol, r.start_date, r.end_date, r.missing_days, r.landed_days) for r in plan.collect()) == [
        ("A", day(4), day(6), 3, 1),
        ("B", day(9), day(9), 1, 0), ("B", day(12), day(12), 1, 0),
        ("NEW", day(2), day(12), 8, 0),
    ]


def test_without_any_staged_bar_there_is_nothing_to_repair(spark):
    assert repair.plan_repair_loads(bars(spark, {"A": [-2]}), stocks(spark, "A"), AS_OF).count() == 0


def test_each_change_between_two_states_is_named(spark):
    def state(rows):
        full = [(1, dt.date(2026, 3, d), Decimal(c), r, Decimal(1), Decimal(1), None, v) for d, c, r, v in rows]
        return spark.createDataFrame(full, "stock_id long, trade_date date, close decimal(14,4), daily_return decimal(10,4), moving_avg_7d decimal(14,4), "
                                           "moving_avg_30d decimal(14,4), volatility_7d decimal(10,4), volume_avg_7d long")
    old = state([(2, 1, None, 1), (3, 2, None, 1), (4, 3, None, 1), (5, 4, None, 1)])
    new = state([(2, 1, None, 1), (3, 9, None, 1), (4, 3, None, 2), (6, 4, None, 1)])
    found = {r.trade_date.day: (r.change, r.old_close, r.new_close) for r in repair.metrics_difference(old, new).collect()}
    assert found == {3: ("corrected", 2, 9), 4: ("restated", 3, 3), 5: ("removed", 4, None), 6: ("added", None, 4)}


def test_results_of_a_batch_mark_the_new_ones(spark):
    schema = "check_id long, batch_id string, check_name string, check_target string, failed_records int, severity string, passed boolean, checked_at timestamp"
    log = spark.createDataFrame([(i, b, "x", "t", 0, "WARN", True, NOW) for i, b in ((1, "a"), (2, None), (3, "a"), (4, None))], schema)
    flags = lambda batch: sorted(r.is_new for r in runs.results_of_batch(log, log.where("check_id < 3"), batch).collect())
    assert flags("a") == [False, True] and flags(None) == [True, True]


def test_requests_that_share_a_batch_are_runs_of_their_own(spark):
    graded = spark.createDataFrame([(f"r{i}", "b", NOW, 1, 1, 0, i, "SUCCESS", f"run {i}") for i in (1, 2)],
                                   "request_id string, batch_id string, run_started_at timestamp, symbols_total int, symbols_ok int, "
                                   "symbols_failed int, rows long, status string, message string")
    log = tables.log_ingestion_runs(spark.createDataFrame([], INGESTION_RUNS), graded, NOW)
    assert sorted((r.log_id, r.rows_inserted, r.status, r.message) for r in log.collect()) == [(1, 1, "SUCCESS", "run 1"), (2, 2, "SUCCESS", "run 2")]


def test_a_batch_keeps_its_place_when_its_first_row_is_dropped(spark, scratch):
    at = lambda minute: dt.datetime(2026, 3, 2, 14, minute, tzinfo=UTC)
    rows = [("early", "A", "no date", *["1"] * 5, at(0)), ("early", "A", "2026-03-02", *["1"] * 5, at(9)), ("late", "A", "2026-03-02", *["2"] * 5, at(5))]
    downloads, raw = spark.createDataFrame(rows, BAR_DOWNLOADS), spark.createDataFrame([], BARS_RAW)
    assert [r.close for r in streams.apply_downloads(raw, downloads).collect()] == [2]
    downloads.write.parquet(f"{scratch}/landing")
    state = streams.stream_ingest_downloads(spark, f"{scratch}/landing", raw, stocks(spark, "A"), f"{scratch}/work", AS_OF, NOW)
    assert [r.close for r in state.collect()] == [2]
    assert streams.run_log(spark, f"{scratch}/work").agg(F.sum("rows_applied")).first()[0] == 2
