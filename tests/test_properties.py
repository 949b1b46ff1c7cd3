"""Property checks of the text rules against a plain Python statement of them."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from amrlake.functions import lenient_double, year_prefix

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")

texts = st.one_of(
    st.text(alphabet=" 0123456789.+-eEx/_n", max_size=8),
    st.sampled_from(["4", " 4 ", ".5", "1.28e2", "8/4", ">4", "nan", "inf", "1_0", "true", "", "4d", "1e"]),
)


def expected_value(text):
    stripped = text.strip(" ")
    if NUMBER.fullmatch(stripped):
        return float(stripped)
    return None


def expected_year(text):
    head = text[:4]
    return int(head) if head and head.isascii() and head.isdigit() else None


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_number_and_year_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", lenient_double("t").alias("v"), year_prefix("t").alias("y")).collect()
    for row in rows:
        assert row.v == expected_value(row.t), json.dumps(row.t)
        assert row.y == expected_year(row.t), json.dumps(row.t)


def test_utc_date_ignores_the_session_zone(spark):
    from datetime import datetime, timezone

    from amrlake.functions import utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        instant = datetime(2024, 1, 8, 3, 0, tzinfo=timezone.utc)
        df = spark.createDataFrame([(instant,)], "t timestamp")
        (row,) = df.select(utc_date("t").alias("d")).collect()
        assert str(row.d) == "2024-01-08"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def expected_ids(text):
    if text is None:
        return None
    if text.lstrip(" ").startswith("["):
        try:
            items = json.loads(text)
        except ValueError:
            return None
        return ";".join(json.dumps(i) if not isinstance(i, str) else i for i in items)
    if text in ("", "0"):
        return None
    return text


ids = st.one_of(
    st.none(),
    st.sampled_from(["", "0", "101", "[]", "[0]", "abc"]),
    st.lists(st.integers(min_value=0, max_value=10**9), max_size=4).map(json.dumps),
    st.lists(st.integers(min_value=0, max_value=10**9), max_size=4).map(lambda xs: json.dumps(xs, separators=(",", ":"))),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(ids, min_size=100, max_size=100))
def test_publication_id_rule(spark, values):
    from amrlake.functions import flatten_ids

    df = spark.createDataFrame([(v,) for v in values], "t string")
    for row in df.select("t", flatten_ids("t").alias("f")).collect():
        assert row.f == expected_ids(row.t), json.dumps(row.t)


def expected_round(x: float) -> float:
    import math

    y = x * 100.0
    whole = math.floor(abs(y))
    rounded = whole + 1 if abs(y) - whole >= 0.5 else whole
    return math.copysign(rounded, y) / 100.0


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=200, max_size=200))
def test_rounding_rule(spark, values):
    from amrlake.functions import round_half_away

    values = values + [1.005, 0.285, 0.145, 2.675, 0.125, -1.005, 0.5, -0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", round_half_away("x").alias("r")).collect():
        assert row.r == expected_round(row.x), repr(row.x)
