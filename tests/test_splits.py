"""Split adjustment, trend trades and index beta on series written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricewell.operators import splits

START = dt.date(2026, 1, 1)
SCHEMA = "stock_id long, trade_date date, close decimal(14,4), volume long"


def series(spark, *closes_by_stock, volume=10):
    rows = [(stock, START + dt.timedelta(day), Decimal(str(close)), volume)
            for stock, closes in enumerate(closes_by_stock, 1) for day, close in enumerate(closes)]
    return spark.createDataFrame(rows, SCHEMA)


def by_day(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy("stock_id", "trade_date").collect()]


@pytest.mark.parametrize("closes, ratios", [
    ([100, 102, 20, 20.4, 21], [1, 1, 5, 1, 1]),          # a split
    ([100, 102, 20, 101, 100], [1, 1, 1, 1, 1]),          # one wrong close
    ([100, 102, 10], [1, 1, 10]),                         # a split on the newest row
    ([100, 50, 50, 50], [1, 1, 1, 1]),                    # the first two rows never are
    ([100, 100, 50, 25, 25], [1, 1, 1, 1, 1]),            # halved twice in a row is no single level shift
    ([170, 170, 100, 100], [1, 1, 2, 1]), ([169.99, 170, 100, 100], [1, 1, 1, 1]),  # ends are included
])
def test_level_shifts_are_splits_and_wrong_closes_are_not(spark, closes, ratios):
    assert [r for r, in by_day(splits.adjust_for_splits(series(spark, closes)), "split_ratio")] == ratios


def test_earlier_rows_are_restated_in_todays_shares(spark):
    found = by_day(splits.split_adjusted_metrics(series(spark, [100, 100, 50, 50, 5, 5])),
                   "later_splits", "adj_close", "adj_volume", "daily_return")
    assert found == [
        (20, Decimal(5), 200, None), (20, Decimal(5), 200, 0), (10, Decimal(5), 100, 0), (10, Decimal(5), 100, 0),
        (1, Decimal(5), 10, 0), (1, Decimal(5), 10, 0)]


def trend(spark, ups, closes):
    rows = [(1, START + dt.timedelta(day), Decimal(close), Decimal(2 if up else 1), Decimal(1))
            for day, (up, close) in enumerate(zip(ups, closes))]
    return spark.createDataFrame(rows, "stock_id long, trade_date date, adj_close decimal(14,4), moving_avg_7d decimal(14,4), moving_avg_30d decimal(14,4)")


@pytest.mark.parametrize("ups, trades", [
    ("0110000", [(2, 4, 2, "66.6667")]),       # bought on the row after the first up row, sold two rows after the last
    ("0100110", [(2, 3, 1, "33.3333"), (5, None, 2, "16.6667")]),  # the second trade has no row to be sold on
    ("0000001", []),                            # too late to act on
    ("1111111", [(1, None, 7, "250.0000")]),
])
def test_trades_follow_the_signal_one_row_later(spark, ups, trades):
    found = splits.crossover_trades(trend(spark, [u == "1" for u in ups], [1, 2, 3, 4, 5, 6, 7])).orderBy("entry_date").collect()
    day = lambda n: None if n is None else START + dt.timedelta(n)
    assert [(r.entry_date, r.exit_date, r.up_rows, r.return_pct) for r in found] == [
        (day(a), day(b), rows, Decimal(pct)) for a, b, rows, pct in trades]


def test_beta_is_the_slope_against_the_index(spark):
    returns = {1: [None, 1, 2, -1, 50], 2: [None, 2, 4, -2, 1], 3: [None, None, None, None, 3], 4: [None, 1, 1, 1, 1]}
    rows = [(s, START + dt.timedelta(d), None if r is None else Decimal(r)) for s, values in returns.items() for d, r in enumerate(values)]
    adjusted = spark.createDataFrame(rows, "stock_id long, trade_date date, daily_return decimal(10,4)")
    stocks = spark.createDataFrame([(1, "^I", True), (2, "A", True), (3, "B", True), (4, "C", True), (5, "D", False)], "stock_id long, symbol string, is_active boolean")
    found = {r.symbol: (r.days, r.beta, r.correlation) for r in splits.index_beta(adjusted, stocks, "^I").collect()}
    assert found["A"] == (3, pytest.approx(2.0), pytest.approx(1.0))
    assert found["B"] == (0, None, None)
    assert found["C"] == (3, pytest.approx(0.0), None)
    assert set(found) == {"A", "B", "C"}
