"""Comparing results with DuckDB over the same tables."""

from __future__ import annotations

import duckdb

TABLES = ["flight_lines", "text_lines", "view_events", "page_view_rows", "view_changes", "air_totals"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project's tables as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normal(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "isoformat"):
        return value.replace(tzinfo=None).isoformat()
    return value


def as_rows(rows) -> list[tuple]:
    """Rows as sorted tuples with bytes as hex, for order-free comparison."""
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)
