"""Normalising vendor text, planning windows, resolving symbols and grading runs.

Each case lies on one side of a boundary that the job's rules draw; expected
dates are computed from the rule, not written out. All rows are made up for the
tests, junk values included.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricewell.operators import ingest
from pricewell.schemas import BAR_DOWNLOADS, BARS_RAW, LOAD_REQUESTS, STOCKS

UTC = dt.timezone.utc
DAY = dt.date(2024, 2, 29)  # a leap day
PLAIN = {"ticker": "QRX.BO", "bar_time": DAY.isoformat(), "open": "7", "high": "8.5", "low": "6.25", "close": "8", "volume": "42"}


def downloads(spark, *changes):
    """One plain vendor row per argument, with the given fields changed."""
    rows = [("run", *(PLAIN | change).values(), dt.datetime(2024, 3, 1, tzinfo=UTC)) for change in changes]
    return spark.createDataFrame(rows, BAR_DOWNLOADS)


def normalized(spark, *changes):
    return ingest.normalize_bars(downloads(spark, *changes)).collect()


def test_plain_bar_keeps_its_values(spark):
    (row,) = normalized(spark, {})
    assert (row.symbol, row.trade_date, row.volume, row.source, row.batch_id) == ("QRX.BO", DAY, 42, "feed_a", "run")
    assert [row.open, row.high, row.low, row.close] == [Decimal("7"), Decimal("8.5"), Decimal("6.25"), Decimal("8")]


@pytest.mark.parametrize("text,value", [
    ("0.00004999", "0"), ("0.00005", "0.0001"), ("-0.00005", "-0.0001"), ("-0.00004999", "0"),
    ("NaN", None), ("inf", None), ("seven", None), ("", None),
])
def test_prices_round_half_away_from_zero_at_four_places(spark, text, value):
    (row,) = normalized(spark, {"open": text})
    assert row.open == (None if value is None else Decimal(value))


@pytest.mark.parametrize("text,value", [("0.999", 0), ("-1.5", -1), ("2e3", 2000), ("nan", None), ("", None), (None, None), ("many", None)])
def test_volume_is_cut_toward_zero_and_missing_is_not_zero(spark, text, value):
    (row,) = normalized(spark, {"volume": text})
    assert row.volume == value


@pytest.mark.parametrize("rest", ["", " 00:00:00", " 23:59:59", "T00:00:00+05:30", "T23:30:00-11:00"])
def test_trade_date_is_the_written_date(spark, rest):
    (row,) = normalized(spark, {"bar_time": DAY.isoformat() + rest})
    assert row.trade_date == DAY


@pytest.mark.parametrize("text", ["29-02-2024", "2023-02-29", "2024-2-29", "", None])
def test_rows_without_a_written_date_go(spark, text):
    assert normalized(spark, {"bar_time": text}) == []


@pytest.mark.parametrize("text,kept", [(None, 0), ("nan", 0), ("NAN", 0), ("-", 1), ("", 1), ("none", 1)])
def test_only_a_missing_close_drops_the_row(spark, text, kept):
    rows = normalized(spark, {"close": text})
    assert len(rows) == kept and all(row.close is None for row in rows)


def test_tickers_are_trimmed_and_repeats_stay(spark):
    assert [row.symbol for row in normalized(spark, *[{"ticker": "\t qRx.bo "}] * 3)] == ["QRX.BO"] * 3
    assert normalized(spark) == []


def test_drop_counts_name_the_reason(spark):
    (row,) = ingest.drop_counts(downloads(spark, {}, {}, {"bar_time": "soon"}, {"close": None})).collect()
    assert (row.rows_received, row.rows_kept, row.dropped_bad_date, row.dropped_missing_close) == (4, 2, 1, 1)


# ------------------------------------------------------------------ planning

TODAY = dt.datetime(2024, 2, 29, 22, 15, tzinfo=UTC)


def day(offset):
    """The date so many days after today."""
    return DAY + dt.timedelta(days=offset)


def requests(spark, start=None, end=None, symbols=None):
    text = [x.isoformat() if isinstance(x, dt.date) else x for x in (start, end)]
    return spark.createDataFrame([("request", "run", TODAY, *text, symbols)], LOAD_REQUESTS)


@pytest.mark.parametrize("start,end,empty,mode,window", [
    (None, "\t", True, "BACKFILL", (-365, 0)),
    ("", None, False, "INCREMENTAL", (-7, 0)),
    (day(0), None, True, "BACKFILL_RANGE", (0, 0)),             # the last start allowed
    (None, day(-40), False, "BACKFILL_RANGE", (-405, -40)),     # the start follows from the end
    (None, day(10), False, "BACKFILL_RANGE", (-355, 0)),        # and does so before the end is clamped
    (day(-3), day(1), False, "BACKFILL_RANGE", (-3, 0)),
    (day(-9), day(-9), False, "BACKFILL_RANGE", (-9, -9)),
])
def test_windows(spark, start, end, empty, mode, window):
    row = ingest.plan_windows(requests(spark, start, end), F.lit(empty)).first()
    assert (row.mode, row.window_start, row.window_end, row.error) == (mode, *map(day, window), None)


@pytest.mark.parametrize("start,end,error", [
    (day(1), None, "future_start"),
    (day(-8), day(-9), "start_after_end"),
    (day(5), day(2), "future_start"),           # comes before the order of the dates
    (day(1), "2023-02-29", "bad_date"),         # comes before all others
    ("2024-1-31", None, "bad_date"),
])
def test_first_error_that_applies(spark, start, end, error):
    row = ingest.plan_windows(requests(spark, start, end), F.lit(False)).first()
    assert (row.mode, row.window_start, row.window_end, row.error) == (None, None, None, error)


def test_an_empty_landing_table_asks_for_a_backfill(spark):
    assert ingest.plan_ingestion_windows(requests(spark), spark.createDataFrame([], BARS_RAW)).first().mode == "BACKFILL"


# ------------------------------------------------------------------- symbols

def stocks(spark):
    """Two active stocks, one of them spelled in mixed case, and an inactive one."""
    rows = [(8, "Zeta.BO", True), (5, "ARUM.BO", True), (6, "GONE.BO", False)]
    return spark.createDataFrame([(i, s, "Made up", None, "BSE", active, TODAY) for i, s, active in rows], STOCKS)


@pytest.mark.parametrize("text,expected", [
    ("zeta.bo,Arum.bo,ZETA.BO", [("ZETA.BO", 8), ("ARUM.BO", 5)]),      # a repeat keeps its first place
    (" , gone.bo ,,", [("GONE.BO", 6)]),                                # inactive stocks match, empty tokens do not count
    ("arum,arum.bo", [("ARUM", None), ("ARUM.BO", 5)]),                 # only whole symbols match
    (" ,\t,", [("ARUM.BO", 5), ("Zeta.BO", 8)]),                        # nothing left: all active stocks in order
    (None, [("ARUM.BO", 5), ("Zeta.BO", 8)]),
])
def test_symbols_resolve_in_first_seen_order(spark, text, expected):
    rows = ingest.resolve_symbols(requests(spark, symbols=text), stocks(spark)).orderBy("pos").collect()
    assert [(r.pos, r.symbol, r.stock_id, r.known) for r in rows] == [
        (pos, symbol, stock_id, stock_id is not None) for pos, (symbol, stock_id) in enumerate(expected, 1)]


# ------------------------------------------------------------------- grading

@pytest.mark.parametrize("failed,total,status", [
    (0, 0, "FAILED"), (0, 1, "SUCCESS"), (2, 5, "PARTIAL"), (3, 7, "FAILED"), (399, 1000, "PARTIAL"), (401, 1000, "FAILED"),
])
def test_more_than_two_fifths_failed_fails_the_run(spark, failed, total, status):
    df = spark.createDataFrame([(total, failed)], "total int, failed int")
    assert df.select(ingest.grade_status(F.col("total"), F.col("failed")).alias("s")).first().s == status


def test_grading_counts_bars_inside_the_window(spark):
    asked = requests(spark, day(-2), day(-1), "zeta.bo,gone.bo,arum.bo")
    resolved = ingest.resolve_symbols(asked, stocks(spark))
    plans = ingest.plans_with_symbols(ingest.plan_windows(asked, F.lit(False)), resolved)
    bar = lambda ticker, offset, **more: {"ticker": ticker, "bar_time": day(offset).isoformat(), **more}
    bars = ingest.normalize_bars(downloads(
        spark, bar("gone.bo", -1, close="-"), bar("gone.bo", -2), bar("zeta.bo", -3), bar("arum.bo", 0), bar("zeta.bo", -1, close=None)))
    (row,) = ingest.grade_ingestion_runs(plans, resolved, bars).collect()
    assert (row.symbols_total, row.symbols_ok, row.symbols_failed, row.rows, row.status) == (3, 1, 2, 2, "FAILED")
    assert row.message == f"window BACKFILL_RANGE {day(-2)} -> {day(-1)}; failed symbols: ZETA.BO, ARUM.BO"


def test_today_is_the_utc_date_whatever_the_session_zone(spark):
    late = dt.datetime(2026, 3, 10, 20, 0, tzinfo=dt.timezone.utc)   # already 11 March in Kolkata
    req = spark.createDataFrame([("r", "b", late, None, None, "")], LOAD_REQUESTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("Asia/Kolkata", "Pacific/Honolulu", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            row = ingest.plan_windows(req, F.lit(False)).first()
            assert row.window_end == dt.date(2026, 3, 10), tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
