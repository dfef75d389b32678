"""Vendor bar files: reading, flattening wide layouts and naming columns.

Vendors deliver daily bars either long (one row per ticker and date) or wide
(one column per field and ticker). Both are turned into one long DataFrame
with plain OHLCV fields before normalisation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewell.schemas import BAR_DOWNLOADS

OHLCV = ("open", "high", "low", "close", "volume")

_PAIR = re.compile(r"^\(?\s*'?([^,'|]+?)'?\s*[,|]\s*'?([^,'|)]+?)'?\s*\)?$")


def read_downloads(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read vendor download rows with the all-text schema, never inferred."""
    return spark.read.schema(BAR_DOWNLOADS).options(**options).format(fmt).load(path)


def split_field_ticker(name: str) -> tuple[str, str] | None:
    """Parse a wide column name such as ``Close|TCS.NS`` or ``('Close', 'TCS.NS')``."""
    m = _PAIR.match(name.strip())
    if not m:
        return None
    return m.group(1).strip(), m.group(2).strip()


def flatten_wide_bars(wide: DataFrame, date_col: str = "Date", keep: tuple[str, ...] = ()) -> DataFrame:
    """Collapse (field, ticker) columns into one row per ticker and date.

    Every ticker's fields become a struct; ``inline`` turns the array of
    structs into rows inside the same task, so flattening never shuffles.
    Tickers with no value at all on a date yield no row for it. ``keep``
    names further columns copied to every output row.
    """
    fields: dict[str, dict[str, str]] = {}
    for name in wide.columns:
        pair = split_field_ticker(name) if name != date_col and name not in keep else None
        if pair is None:
            continue
        field, ticker = pair
        fields.setdefault(ticker, {})[field.strip().lower()] = name
    if not fields:
        schema = StructType(
            [StructField(date_col, wide.schema[date_col].dataType), StructField("ticker", StringType())]
            + [wide.schema[k] for k in keep]
            + [StructField(f, StringType()) for f in OHLCV]
        )
        return wide.sparkSession.createDataFrame([], schema)
    structs = []
    for ticker in sorted(fields):
        cols = fields[ticker]
        values = [
            (F.col(f"`{cols[f]}`").cast("string") if f in cols else F.lit(None).cast("string")).alias(f)
            for f in OHLCV
        ]
        structs.append(F.struct(F.lit(ticker).alias("ticker"), *values))
    rows = wide.select(F.col(f"`{date_col}`"), *[F.col(f"`{k}`") for k in keep], F.inline(F.array(*structs)))
    any_value = F.lit(False)
    for f in OHLCV:
        any_value = any_value | F.col(f).isNotNull()
    return rows.where(any_value)


def flatten_wide_maps(wide: DataFrame, keys: list[str], values: str = "values") -> DataFrame:
    """Collapse rows that hold a map from ``Field|TICKER`` to value into one row per ``keys`` and ticker.

    The form for files with very many tickers: the plan is the same however many
    there are, and a ticker is never known before its rows are read.
    """
    cells = wide.select(*keys, F.explode(values).alias("_name", "_value")).where(F.col("_value").isNotNull())
    part = lambda n: F.trim(F.split_part("_name", F.lit("|"), F.lit(n)))
    return cells.groupBy(*keys, part(2).alias("ticker")).agg(
        *[F.max(F.when(F.lower(part(1)) == f, F.col("_value"))).alias(f) for f in OHLCV])


def store_by_batch(downloads: DataFrame, path: str) -> DataFrame:
    """Write vendor rows to a new folder with one partition per batch, and return them read back.

    Joined with planned requests, such a table is read for the requested batches alone.
    """
    downloads.write.partitionBy("batch_id").parquet(path)
    return read_downloads(downloads.sparkSession, path)


def standard_name(name: str) -> str:
    """Trim, lower-case and turn spaces into underscores."""
    return re.sub(r"\s+", "_", name.strip().lower())


def standardize_columns(df: DataFrame) -> DataFrame:
    """Normalise vendor column names and find the date column.

    The date column is the one named ``date`` (or ``datetime``), else the
    first column, and is returned as ``date``. When any OHLCV column is
    missing the result has the standard columns and no rows.
    """
    renamed = df.toDF(*[standard_name(c) for c in df.columns])
    names = renamed.columns
    date_name = next((c for c in ("date", "datetime") if c in names), names[0] if names else None)
    missing = [c for c in OHLCV if c not in names]
    if date_name is None or missing:
        schema = StructType([StructField("date", StringType())] + [StructField(c, StringType()) for c in OHLCV])
        return df.sparkSession.createDataFrame([], schema)
    rest = [c for c in names if c not in (date_name, *OHLCV)]
    return renamed.select(F.col(date_name).alias("date"), *OHLCV, *rest)
