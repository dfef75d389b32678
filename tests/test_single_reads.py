"""Jobs that read or change the rows of a few stocks only."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pricewell import jobs
from pricewell.session import work_root
from pricewell.sources.tables import Warehouse

AS_OF = dt.date(2026, 3, 10)
NOW = dt.datetime(2026, 3, 10, 14, tzinfo=dt.timezone.utc)


def newest_folder(spark, job):
    folders = glob.glob(f"{work_root(spark).removeprefix('file:')}/pricewell/{job}-*")
    return max(folders, key=os.path.getmtime)


def test_one_symbol_history_equals_the_full_report(spark, data_dir):
    root = str(data_dir / "sf0.001")
    every = jobs.price_history(spark, root, AS_OF, days=400)
    symbol = every.select("symbol").first().symbol
    one = jobs.price_history_one_symbol(spark, root, f" {symbol.lower()} ", AS_OF, days=400)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, every.where(every.symbol == symbol).select(*one.columns).collect()))
    assert jobs.price_history_one_symbol(spark, root, "none such", AS_OF).count() == 0


def test_single_stock_scans_filter_by_symbol(spark, data_dir):
    plan = jobs.stock_detail(spark, str(data_dir / "sf0.001"), "^pxa100", AS_OF)._jdf.queryExecution().toString()
    assert "^PXA100" in plan.split("PushedFilters")[1] or "EqualTo(symbol,^PXA100)" in plan


def test_watchlist_page_splits_watched_and_addable(spark, data_dir):
    root = str(data_dir / "sf0.001")
    warehouse = Warehouse(spark, root)
    rows = jobs.watchlist_page_one_user(spark, root, 3, AS_OF).collect()
    watched = {r.stock_id for r in warehouse.watch_entries.where("user_id = 3").collect()}
    active = {r.stock_id for r in warehouse.stocks.where("is_active").collect()}
    assert {r.stock_id for r in rows if r.section == "watched"} == watched
    assert {r.stock_id for r in rows if r.section == "addable"} == active - watched
    view = jobs.watchlist_view(spark, root, AS_OF).where("user_id = 3").select("stock_id", "rank", "trade_date", "close").collect()
    assert {(r.stock_id, r.rank, r.trade_date, r.close) for r in rows if r.section == "watched"} == set(map(tuple, view))


def test_cascade_delete_removes_published_rows_of_inactive_stocks(spark, data_dir):
    root = str(data_dir / "odd")
    gone = [r.stock_id for r in Warehouse(spark, root).stocks.where("not is_active").collect()]
    before = jobs.staging.stage_daily_prices(
        Warehouse(spark, root).bars_raw, Warehouse(spark, root).stocks.selectExpr("stock_id", "symbol", "true AS is_active"), AS_OF)
    assert before.where(before.stock_id.isin(gone)).count() > 0
    jobs.cascade_delete_inactive(spark, root, AS_OF, NOW)
    folder = newest_folder(spark, "cascade_delete")
    for table in ("daily_prices", "stock_metrics"):
        left = spark.read.parquet(f"{folder}/{table}")
        assert left.count() == before.where(~before.stock_id.isin(gone)).count()
        assert left.where(left.stock_id.isin(gone)).count() == 0
