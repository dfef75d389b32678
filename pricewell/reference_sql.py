"""Reference SQL that states the expected result of queries expressible in plain SQL.

Each ``<query>.sql`` file lives beside the operator that implements the
query. The SQL is written for DuckDB over the warehouse tables registered as
views under their table names, and works in exact integer units where the
warehouse rounds decimals, so it can check the Spark results value for value.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out: dict[str, str] = {}
    for package in ("pricewell.operators", "pricewell.plans", "pricewell.streaming"):
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text()
    return out
