"""Report parameters: filters, validation and ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewell import jobs
from pricewell.operators import reports, runs
from pricewell.sources.tables import Warehouse

AS_OF = dt.date(2026, 3, 10)


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_overview_sector_filter_is_exact_and_blank_means_none(spark, root):
    all_rows = jobs.stock_overview(spark, root, as_of=AS_OF).count()
    assert jobs.stock_overview(spark, root, as_of=AS_OF, sector="  ").count() == all_rows
    stocks = Warehouse(spark, root).stocks
    sector = stocks.where("is_active and sector is not null").first().sector
    expected = stocks.where(F.col("is_active") & (F.col("sector") == sector)).count()
    assert jobs.stock_overview(spark, root, as_of=AS_OF, sector=sector).count() == expected
    assert jobs.stock_overview(spark, root, as_of=AS_OF, sector=sector.lower() + "x").count() == 0


def test_history_for_one_symbol_is_case_insensitive(spark, root):
    mets = jobs.stock_metrics(spark, root, as_of=AS_OF)
    one = reports.price_history(mets, AS_OF, 30, symbol="^pxa100").collect()
    assert one and {r.symbol for r in one} == {"^PXA100"}
    assert [r.pos for r in one] == sorted(r.pos for r in one)
    with pytest.raises(ValueError):
        reports.price_history(mets, AS_OF, 0)


def test_sort_keys_are_checked(spark, root):
    overview = jobs.stock_overview(spark, root, as_of=AS_OF)
    with pytest.raises(ValueError):
        reports.sort_stocks(overview, "volume", "desc")
    with pytest.raises(ValueError):
        reports.sort_stocks(overview, "symbol", "sideways")
    ranked = reports.sort_stocks(overview, "close", "asc").orderBy("rank").collect()
    closes = [r.stock_id for r in ranked]
    assert len(closes) == overview.count()


def test_limits_are_checked(spark, root):
    wh = Warehouse(spark, root)
    with pytest.raises(ValueError):
        reports.top_movers(jobs.stock_metrics(spark, root, as_of=AS_OF), wh.stocks, 21)
    with pytest.raises(ValueError):
        runs.recent_runs(wh.ingestion_runs, 101)
    with pytest.raises(ValueError):
        runs.latest_quality_results(wh.quality_results, 0)


def test_movers_both_sides_rank_from_one(spark, root):
    rows = jobs.top_movers(spark, root, as_of=AS_OF, limit=3).collect()
    for side in ("gainer", "loser"):
        ranks = sorted(r.rank for r in rows if r.side == side)
        assert ranks == list(range(1, len(ranks) + 1))
    gainers = sorted((r.rank, r.daily_return) for r in rows if r.side == "gainer")
    assert [g[1] for g in gainers] == sorted((g[1] for g in gainers), reverse=True)


def test_blank_search_keeps_every_active_stock(spark, root):
    stocks = Warehouse(spark, root).stocks
    assert reports.search_stocks(stocks, " \t").count() == stocks.where("is_active").count()
    assert reports.search_stocks(stocks, "%").count() == stocks.where("is_active and (symbol like '%\\%%' or company_name like '%\\%%')").count()


def test_run_durations_round_half_away_and_stay_null_while_running(spark):
    from pricewell.schemas import INGESTION_RUNS

    start = dt.datetime(2026, 3, 10, 14, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", start, start + dt.timedelta(seconds=1.5), 1, 1, 0, 1, "SUCCESS", "ok"),
        (2, "b", start + dt.timedelta(minutes=1), start + dt.timedelta(minutes=1, seconds=2.5), 1, 1, 0, 1, "SUCCESS", "ok"),
        (3, "c", start + dt.timedelta(minutes=2), start + dt.timedelta(minutes=2, seconds=2, microseconds=499999), 1, 1, 0, 1, "SUCCESS", "ok"),
        (4, "d", start + dt.timedelta(minutes=3), None, 0, 0, 0, 0, "RUNNING", None),
    ]
    out = {r.log_id: (r.rank, r.duration_seconds) for r in runs.recent_runs(spark.createDataFrame(rows, INGESTION_RUNS)).collect()}
    assert out == {4: (1, None), 3: (2, 2), 2: (3, 3), 1: (4, 2)}


def test_watch_candidates_are_filtered_where_they_are_made(spark):
    users = spark.createDataFrame([(1,), (2,), (3,), (3,)], "user_id long")
    watch = spark.createDataFrame([(1, 10), (1, 12), (2, 11), (9, 10)], "user_id long, stock_id long")
    stocks = spark.createDataFrame([(10, True), (11, True), (12, False)], "stock_id long, is_active boolean")
    pairs = reports.watchlist_candidates(users, watch, stocks)
    assert sorted(map(tuple, pairs.collect())) == [(1, 11), (2, 10), (3, 10), (3, 11)]
    above = pairs._jdf.queryExecution().executedPlan().toString().split("BroadcastNestedLoopJoin")[0]
    assert "Join" not in above and "Exchange" not in above
