"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect

import duckdb
import pytest

from pricewell import jobs
from pricewell.reference_sql import oracle_queries
from pricewell.schemas import TABLES

# The values that the SQL states.
PARAMETERS = {
    "as_of": dt.date(2026, 3, 10), "now": dt.datetime(2026, 3, 10, 14, tzinfo=dt.timezone.utc),
    "symbol": "^pxa100", "needle": "  KA ", "previous_cutoff": dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
    "previous_now": dt.datetime(2025, 12, 31, 14, tzinfo=dt.timezone.utc),
}
QUERIES = sorted(oracle_queries())


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def warehouse(request, data_dir):
    root = str(data_dir / request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, warehouse, name):
    root, con = warehouse
    expected = _rows(con.sql(oracle_queries()[name]).fetchall())
    job = getattr(jobs, name)
    required = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty][2:]
    got = _rows(job(spark, root, **{p: PARAMETERS[p] for p in required}).collect())
    assert got == expected


def test_later_bars_count_once_the_reporting_date_reaches_them(spark, data_dir):
    root = str(data_dir / "sf0.001")
    newest = lambda as_of: jobs.stage_daily_prices(spark, root, as_of).agg({"trade_date": "max"}).first()[0]
    assert newest(dt.date(2026, 3, 10)) <= dt.date(2026, 3, 10) < newest(dt.date(2030, 1, 1))
