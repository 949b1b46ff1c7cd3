"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("amr_raw", "genome_metadata", "api_pages", "metadata_responses", "pathogens", "drug_panels", "regions")


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).tz_localize(None).isoformat() if pd.Timestamp(value).tzinfo else pd.Timestamp(value).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _cell(v)) for k, v in value.items()))
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _cell(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(_cell(v) for v in row) for row in result.fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_rows, sql_rows, label: str = "") -> None:
    left = sorted(spark_rows, key=_key)
    right = sorted(sql_rows, key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert a == b, f"{label}: first differing row\n spark: {a}\n   sql: {b}"
