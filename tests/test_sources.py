"""Vendor files read with the all-text schema, whatever their format."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pricewell.operators import ingest
from pricewell.schemas import BAR_DOWNLOADS
from pricewell.sources import vendor

UTC = dt.timezone.utc
FETCHED = dt.datetime(2024, 3, 1, 14, tzinfo=UTC)
# Made-up vendor rows, junk values included: one to round, one plain, one without a usable date.
ROWS = [
    ("run", " arum.bo", "2024-02-29 15:30:00", "n/a", "3", "2", "2.71825", "18.9", FETCHED),
    ("run", "QRX.BO", "2024-02-29", "7", "8.5", "6.25", "8", "42", FETCHED),
    ("run", "QRX.BO", "29-02-2024", "7", "8.5", "6.25", "8", "42", FETCHED),
]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_downloads_read_the_same_in_every_format(spark, scratch, fmt):
    path = os.path.join(scratch, fmt)
    df = spark.createDataFrame(ROWS, BAR_DOWNLOADS)
    options = {"header": "true"} if fmt == "csv" else {}
    df.write.options(**options).format(fmt).save(path)
    read = vendor.read_downloads(spark, path, fmt, **options)
    assert read.schema == BAR_DOWNLOADS
    got = sorted(tuple(r) for r in ingest.normalize_bars(read).select("symbol", "trade_date", "open", "close", "volume").collect())
    assert [g[0] for g in got] == ["ARUM.BO", "QRX.BO"]
    assert [str(g[3]) for g in got] == ["2.7183", "8.0000"]
    assert got[0][2] is None and got[0][4] == 18


def test_standardize_columns_yields_no_rows_without_volume(spark):
    df = spark.createDataFrame([("2025-01-02", "1", "2", "0.5", "1.5")], "Date string, Open string, High string, Low string, Close string")
    out = vendor.standardize_columns(df)
    assert out.columns == ["date", "open", "high", "low", "close", "volume"] and out.count() == 0


def test_standardize_columns_finds_a_datetime_column(spark):
    df = spark.createDataFrame([("x", "2025-01-02", "1", "2", "0.5", "1.5", "7")],
                               "Ticker string, Datetime string, ` Open` string, HIGH string, low string, Close string, Volume string")
    out = vendor.standardize_columns(df)
    assert out.columns == ["date", "open", "high", "low", "close", "volume", "ticker"]
    assert out.first().date == "2025-01-02"


def test_flatten_wide_bars(spark):
    wide = spark.createDataFrame(
        [("2025-01-02", "1", "2", "0.5", "1.5", "10", None, None, None, None, None)],
        "Date string, `Open|QRX.BO` string, `High|QRX.BO` string, `Low|QRX.BO` string, `Close|QRX.BO` string, "
        "`Volume|QRX.BO` string, `('Open', 'ARUM.BO')` string, `('High', 'ARUM.BO')` string, "
        "`('Low', 'ARUM.BO')` string, `('Close', 'ARUM.BO')` string, `('Volume', 'ARUM.BO')` string",
    )
    rows = vendor.flatten_wide_bars(wide).collect()
    assert [(r.ticker, r.open, r.close, r.volume) for r in rows] == [("QRX.BO", "1", "1.5", "10")]


def test_flatten_wide_maps_needs_no_list_of_tickers(spark):
    wide = spark.createDataFrame(
        [("2025-01-02", {"Open|QRX.BO": "1", "Close|QRX.BO": "1.5", "Volume|ARUM.BO": "7", "Low|NONE": None})], "day string, values map<string,string>")
    rows = vendor.flatten_wide_maps(wide, ["day"]).orderBy("ticker").collect()
    assert [tuple(r) for r in rows] == [("2025-01-02", "ARUM.BO", None, None, None, None, "7"), ("2025-01-02", "QRX.BO", "1", None, None, "1.5", None)]


def test_only_requested_batches_are_read(spark, scratch):
    rows = [(f"run{i}", *ROWS[1][1:]) for i in range(5)]
    stored = vendor.store_by_batch(spark.createDataFrame(rows, BAR_DOWNLOADS), f"{scratch}/by_batch")
    day = dt.date(2024, 2, 29)
    plans, resolved = f"{scratch}/plans", f"{scratch}/resolved"
    spark.createDataFrame([("r", "run3", day, day, None)], "request_id string, batch_id string, window_start date, window_end date, problem string").write.parquet(plans)
    spark.createDataFrame([("r", "QRX.BO", 1)], "request_id string, symbol string, pos int").write.parquet(resolved)
    read = ingest.scan_vendor_bars(stored, spark.read.parquet(plans), spark.read.parquet(resolved))
    assert "dynamicpruning" in read._jdf.queryExecution().executedPlan().toString()
    assert [r.batch_id for r in read.collect()] == ["run3"]
