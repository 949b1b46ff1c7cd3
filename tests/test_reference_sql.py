"""Every query with reference SQL returns the same rows as that SQL (order aside).

Checked on the smallest scale and on the odd copy of the tables (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from amrlake import queries
from amrlake.reference_sql import statements
from compare import assert_same_rows, duckdb_connection, rows_of_duckdb, rows_of_spark
from conftest import data_root

STATEMENTS = statements()
NAMES = sorted(n for n in STATEMENTS if hasattr(queries, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, name):
    con = duckdb_connection(folder)
    df = getattr(queries, name)(spark, folder)
    cols, expected = rows_of_duckdb(con, STATEMENTS[name])
    assert cols == df.columns
    assert_same_rows(rows_of_spark(df), expected, f"{name} @ {os.path.basename(folder)}")
