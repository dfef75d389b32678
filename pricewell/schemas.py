"""Explicit schemas of every warehouse table.

Tables are always read with these schemas, never inferred, so a vendor file
with a surprising column type fails loudly instead of silently changing the
meaning of a query.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(14, 4)
PERCENT = DecimalType(10, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BARS_RAW = _schema(
    ("id", LongType()),
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
    ("source", StringType()),
    ("ingested_at", TimestampType()),
    ("batch_id", StringType()),
)

# Vendor rows arrive as text: every value column is a string until normalised.
BAR_DOWNLOADS = _schema(
    ("batch_id", StringType()),
    ("ticker", StringType()),
    ("bar_time", StringType()),
    ("open_text", StringType()),
    ("high_text", StringType()),
    ("low_text", StringType()),
    ("close_text", StringType()),
    ("volume_text", StringType()),
    ("fetched_at", TimestampType()),
)

STOCKS = _schema(
    ("stock_id", LongType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("exchange", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
)

INGESTION_RUNS = _schema(
    ("log_id", LongType()),
    ("batch_id", StringType()),
    ("run_started_at", TimestampType()),
    ("run_ended_at", TimestampType()),
    ("symbols_total", IntegerType()),
    ("symbols_ok", IntegerType()),
    ("symbols_failed", IntegerType()),
    ("rows_inserted", IntegerType()),
    ("status", StringType()),
    ("message", StringType()),
)

QUALITY_RESULTS = _schema(
    ("check_id", LongType()),
    ("batch_id", StringType()),
    ("check_name", StringType()),
    ("check_target", StringType()),
    ("failed_records", IntegerType()),
    ("severity", StringType()),
    ("passed", BooleanType()),
    ("details", StringType()),
    ("checked_at", TimestampType()),
)

LOAD_REQUESTS = _schema(
    ("request_id", StringType()),
    ("batch_id", StringType()),
    ("requested_at", TimestampType()),
    ("start_text", StringType()),
    ("end_text", StringType()),
    ("symbols_text", StringType()),
)

APP_USERS = _schema(
    ("user_id", LongType()),
    ("role", StringType()),
    ("created_at", TimestampType()),
)

WATCH_ENTRIES = _schema(
    ("user_id", LongType()),
    ("stock_id", LongType()),
    ("added_on", TimestampType()),
)

WATCH_REQUESTS = _schema(
    ("request_seq", LongType()),
    ("user_id", LongType()),
    ("action", StringType()),
    ("symbol_text", StringType()),
    ("requested_at", TimestampType()),
)

LISTING_SEED = _schema(
    ("seed_pos", LongType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("exchange", StringType()),
)

TABLES: dict[str, StructType] = {
    "bars_raw": BARS_RAW,
    "bar_downloads": BAR_DOWNLOADS,
    "stocks": STOCKS,
    "ingestion_runs": INGESTION_RUNS,
    "quality_results": QUALITY_RESULTS,
    "load_requests": LOAD_REQUESTS,
    "app_users": APP_USERS,
    "watch_entries": WATCH_ENTRIES,
    "watch_requests": WATCH_REQUESTS,
    "listing_seed": LISTING_SEED,
}
