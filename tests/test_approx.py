"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from amrlake.plans import isolates, mic
from amrlake.plans.records import records_at


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def recs(spark, request):
    import os

    from conftest import data_root

    return records_at(spark, os.path.join(data_root(), request.param))


def test_distinct_isolates_within_five_percent(recs):
    exact = {(r.organism, r.antibiotic): r.isolates for r in isolates.isolates_per_pair(recs).collect()}
    approx = {(r.organism, r.antibiotic): r.isolates_approx for r in isolates.approx_distinct_isolates(recs).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_quantile_ranks_within_tolerance(recs):
    values = defaultdict(list)
    for r in recs.filter("measurement_value IS NOT NULL").select("organism", "antibiotic", "measurement_value").collect():
        values[(r.organism, r.antibiotic)].append(r.measurement_value)
    rows = mic.approx_mic_quantiles(recs).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[(r.organism, r.antibiotic)])
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90
        tol = max(1.0, 0.01 * n)
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_antibiotics_sketch(recs):
    counts = defaultdict(lambda: defaultdict(int))
    for r in recs.select("organism", "antibiotic").collect():
        counts[r.organism][r.antibiotic] += 1
    reported = defaultdict(dict)
    for r in isolates.approx_top_antibiotics(recs).collect():
        reported[r.organism][r.antibiotic] = r.times_tested_approx
    for organism, per_drug in counts.items():
        n = sum(per_drug.values())
        got = reported[organism]
        assert len(got) <= 10
        for drug, est in got.items():
            assert abs(est - per_drug[drug]) <= 0.01 * n
        ranked = sorted(per_drug.values(), reverse=True)
        if len(ranked) <= 10:
            assert set(got) == set(per_drug)
        else:
            tenth = ranked[9]
            for drug, c in per_drug.items():
                if c > tenth + 0.02 * n:
                    assert drug in got


def test_mic50_mic90_brute_force(recs):
    values = defaultdict(list)
    for r in recs.filter("measurement_value IS NOT NULL").select("organism", "antibiotic", "measurement_value").collect():
        values[(r.organism, r.antibiotic)].append(r.measurement_value)
    for r in mic.mic50_mic90(recs).collect():
        vals = sorted(values[(r.organism, r.antibiotic)])
        n = len(vals)
        at_or_below = {v: sum(1 for x in vals if x <= v) for v in set(vals)}
        assert r.mic50 == min(v for v, c in at_or_below.items() if 2 * c >= n)
        assert r.mic90 == min(v for v, c in at_or_below.items() if 10 * c >= 9 * n)
