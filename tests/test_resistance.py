"""Resistance models against brute-force versions on made-up results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np

from amrlake import schemas
from amrlake.operators import conform_schema
from amrlake.plans import resistance


def _records(spark, rows, schema):
    return conform_schema(spark.createDataFrame(rows, schema), schemas.RECORDS)


def _log_likelihood(m, s, ranges):
    below = lambda x: 0.0 if x == -math.inf else 1.0 if x == math.inf else 0.5 * math.erfc((m - x) / s / math.sqrt(2))
    return sum(math.log(max(below(b) - below(a), 1e-300)) for a, b in ranges)


def test_typical_mics_are_the_most_likely_ones(spark):
    draw = random.Random(1)
    tails = {"<=": (-math.inf, 0), "<": (-math.inf, -1), ">": (0, math.inf), ">=": (-1, math.inf)}
    rows, ranges = [], defaultdict(list)
    for drug, centre in (("a", 0.5), ("b", 5.2), ("c", -6.0)):
        for _ in range(200):
            step = round(draw.gauss(centre, 1.5))
            sign = draw.choice(["=", None, "=", "<=", ">", "<", ">=", " >"])
            rows.append(("o", drug, sign, float(2**step)))
            low, high = tails.get(sign, (-1, 0))
            ranges[drug].append((step + low, step + high))
    rows += [("o", "a", "=", v) for v in (0.0, -1.0, None, math.inf, math.nan)]  # not counted
    rows += [("o", "same", "=", 4.0)] * 30 + [("o", "few", "=", v) for v in (1.0, 64.0)] + [("o", None, "=", 1.0)] * 20
    found = resistance.censored_mic_summary(
        _records(spark, rows, "organism string, antibiotic string, measurement_sign string, measurement_value double")
    ).collect()
    assert {(r.antibiotic, r.records) for r in found} == {("a", 200), ("b", 200), ("c", 200)}
    for r in found:
        m, s = math.log2(r.typical_mic), r.spread
        best = _log_likelihood(m, s, ranges[r.antibiotic])
        steps = (-1e-3, 0, 1e-3)
        assert all(best >= _log_likelihood(m + a, s + b, ranges[r.antibiotic]) for a in steps for b in steps)
        assert r.censored == sum(math.isinf(a) or math.isinf(b) for a, b in ranges[r.antibiotic])


def _all_divisions(years, least):
    """Every division of the years' points into periods, with its value."""
    points = sum(map(len, years))
    for k in range(len(years)):
        for cuts in combinations(range(1, len(years)), k):
            starts = [0, *cuts]
            periods = [sum(years[a:b], []) for a, b in zip(starts, [*starts[1:], len(years)])]
            if all(len(p) >= least for p in periods):
                spread = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in periods)
                value = points * math.log(max(spread / points, 1e-4)) + 2 * (k + 1) * math.log(points)
                yield round(value, 7), k, starts


def test_periods_are_the_best_of_all_divisions():
    draw = random.Random(2)
    several = 0
    for case in range(150):
        levels = [draw.choice([0, 0, 2, 5]) for _ in range(draw.randint(1, 8))]
        noise = draw.choice([0, 0.3, 1.5])
        years = [[level + draw.gauss(0, noise) for _ in range(draw.randint(1, 15))] for level in levels]
        n, total = np.array([len(y) for y in years], float), np.array([sum(y) for y in years], float)
        found = resistance.best_periods(n, total, np.array([sum(x * x for x in y) for y in years]))
        expected = min(_all_divisions(years, 10), default=(0, 0, []))[2]
        assert found == expected, (case, levels)
        several += len(found) > 1
    assert several > 20


def test_shift_rows_of_a_jump(spark):
    rows = [("o", "a", f"573.{y}{i}", y, v) for y, v in ((2003, 1.0), (2004, 1.0), (2008, 8.0)) for i in range(10)]
    rows += [("o", "b", f"573.{i}", 2005, 2.0) for i in range(9)]
    found = resistance.mic_shift_years(
        _records(spark, rows, "organism string, antibiotic string, genome_id string, year_inserted int, measurement_value double")
    )
    assert sorted(map(tuple, found.collect())) == [("o", "a", 2003, 2004, 20, 1.0, None), ("o", "a", 2008, 2008, 10, 8.0, 3.0)]


def test_multidrug_patterns_match_all_subsets(spark):
    draw = random.Random(3)
    drugs = [f"d{i}" for i in range(7)]
    rows, isolates = [], defaultdict(dict)
    for i in range(300):
        organism, levels = draw.choice("pq"), [1.0, 16.0, 16.0] if draw.random() < 0.3 else [1.0, 1.0, 2.0]
        for drug in draw.sample(drugs, draw.randint(0, 7)):
            value = draw.choice(levels)
            rows.append((organism, f"573.{i}", drug, value))
            isolates[organism, i][drug] = value
    expected = set()
    for organism in "pq":
        own = [mics for (o, _), mics in isolates.items() if o == organism]
        usual = {d: median(m[d] for m in own if d in m) for d in drugs}
        raised = [frozenset(d for d in m if m[d] > 2.1 * usual[d]) for m in own]
        sets = [frozenset(s) for k in range(2, 8) for s in combinations(drugs, k)]
        count = {s: sum(s <= r for r in raised) for s in sets}
        for s in sets:
            closed = not any(count[s | {d}] == count[s] for d in drugs if d not in s)
            if closed and count[s] >= max(3, len(own) / 100):
                expected.add((organism, ";".join(sorted(s)), count[s], sum(s <= m.keys() for m in own)))
    found = resistance.multidrug_patterns(
        _records(spark, rows, "organism string, genome_id string, antibiotic string, measurement_value double")
    ).collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert len(expected) > 30
