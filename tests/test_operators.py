"""Generic operators and the JSON snapshot reader."""

from __future__ import annotations

import json

from amrlake import schemas
from amrlake.operators import conform_schema, pivot_matrix, union_all


def test_conform_schema_adds_drops_and_orders(spark):
    df = spark.createDataFrame([("g1", "Kenya", "x")], "genome_id string, isolation_country string, extra string")
    out = conform_schema(df, schemas.METADATA)
    assert out.columns == list(schemas.METADATA_FIELDS)
    (row,) = out.collect()
    assert (row.genome_id, row.isolation_country, row.host_group) == ("g1", "Kenya", None)


def test_union_all_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1,), (1,)], "k int")
    rows = [tuple(r) for r in union_all(a, b).collect()]
    assert sorted(rows, key=lambda r: (r[0], r[1] or "")) == [(1, None), (1, None), (1, "x")]


def test_pivot_matrix_over_observed_keys(spark):
    pairs = spark.createDataFrame(
        [("A", "colistin", 1.0), ("A", "meropenem", 2.0), ("B", "meropenem", 4.0)],
        "organism string, antibiotic string, median_mic double",
    )
    out = pivot_matrix(pairs, "organism", "antibiotic", "median_mic")
    assert out.columns == ["organism", "colistin", "meropenem"]
    assert [tuple(r) for r in out.collect()] == [("A", 1.0, 2.0), ("B", None, 4.0)]
