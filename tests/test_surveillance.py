"""Trends, regional comparison and possible outbreaks on small tables built by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from amrlake.plans import surveillance
from amrlake.schemas import REGIONS
from builders import metadata, records

DRUGS = ("amikacin", "colistin", "meropenem")


def isolate(genome_id: str, mics: dict[str, float], **fields) -> list[dict]:
    return [{"genome_id": genome_id, "antibiotic": d, "measurement_value": m, **fields} for d, m in mics.items()]


def test_mics_that_double_each_year_have_slope_one(spark):
    rows = [
        {"genome_id": f"573.{year}{i}", "measurement_value": 2.0 ** (year - 2010), "year_inserted": year}
        for year in range(2010, 2014)
        for i in range(3)
    ]
    # A reference strain tested very often in one year is still one point.
    rows += [{"genome_id": "573.20100", "measurement_value": 1.0, "year_inserted": 2010}] * 50
    rows += [{"measurement_value": 0.0}, {"measurement_value": None}, {"genome_id": None}, {"year_inserted": 1999}]
    (row,) = surveillance.mic_trend(records(spark, rows)).collect()
    assert (row.points, row.first_year, row.last_year, row.dilutions_per_year) == (12, 2010, 2013, 1.0)


def test_region_comparison_needs_enough_isolates_on_both_sides(spark):
    countries = ["Kenya"] * 10 + ["Peru"] * 11 + ["kenya", "", None]
    rows = [{"genome_id": f"573.{i}", "measurement_value": float(i)} for i in range(len(countries))]
    known = metadata(spark, [{"genome_id": f"573.{i}", "isolation_country": c} for i, c in enumerate(countries)])
    regions = spark.createDataFrame([("Africa", "Kenya"), ("Africa", "Ghana"), ("Asia", "Japan")], REGIONS)
    (row,) = surveillance.region_mic_comparison(records(spark, rows), known, regions).collect()
    assert (row.region, row.isolates_inside, row.isolates_outside) == ("Africa", 10, 12)
    assert (row.median_inside, row.median_outside) == (4.5, 15.5)
    assert surveillance.region_mic_comparison(records(spark, rows), known, regions.limit(0)).count() == 0


def test_outbreak_links_chain_over_time_and_need_three_agreeing_drugs(spark):
    base = dict.fromkeys(DRUGS, 1.0)
    profiles = {
        "573.1": (base, "2020-01-01"),
        "573.2": (base, "2020-01-01T08:00:00Z"),
        "573.3": ({**base, "meropenem": 2.0}, "2020-01-31"),
        "573.4": ({**base, "meropenem": 4.0}, "2020-03-01"),
        "573.5": (base, "2020-03-02"),  # two dilutions from 573.4, too late for the others
        "573.6": ({"amikacin": 1.0, "colistin": 1.0}, "2020-01-01"),
        "573.7": (base, "2020-01"),
        "573.8": (base, "2020-02-30"),
        "573.9": ({**base, "meropenem": 0.0}, "2020-01-01"),
    }
    rows = [row for name, (mics, _) in profiles.items() for row in isolate(name, mics)]
    known = metadata(
        spark,
        [{"genome_id": n, "isolation_country": "Kenya", "collection_date": day} for n, (_, day) in profiles.items()],
    )
    found = surveillance.possible_outbreaks(records(spark, rows), known).collect()
    assert {(r.genome_id, r.group_id, r.isolates) for r in found} == {(f"573.{i}", "573.1", 4) for i in (1, 2, 3, 4)}


@pytest.mark.parametrize("block", [4, 1000])
def test_outbreaks_in_a_crowded_window_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(surveillance, "BLOCK_ISOLATES", block)
    choose = random.Random(5)
    isolates = {
        f"573.{i}": ({d: choose.choice([0.06, 0.125, 0.25, 1.0, 4.0]) for d in choose.sample([*DRUGS, "cefepime"], 3)}, choose.randint(1, 28))
        for i in range(60)
    }
    group = {name: name for name in isolates}
    linked = set()
    for a, (mics, _) in isolates.items():
        for b, (others, _) in isolates.items():
            shared = mics.keys() & others.keys()
            if a != b and len(shared) >= 3 and all(max(mics[d], others[d]) <= 2.1 * min(mics[d], others[d]) for d in shared):
                linked.add(a)
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {name: new if g == old else g for name, g in group.items()}
    rows = [row for name, (mics, _) in isolates.items() for row in isolate(name, mics)]
    known = metadata(
        spark,
        [
            {"genome_id": n, "isolation_country": "Peru", "collection_date": f"2021-05-{day:02d}"}
            for n, (_, day) in isolates.items()
        ],
    )
    found = {r.genome_id: r.group_id for r in surveillance.possible_outbreaks(records(spark, rows), known).collect()}
    assert linked and found == {name: group[name] for name in linked}


def test_profiles_match_only_when_every_shared_drug_agrees():
    near = surveillance.matching_profiles(
        [{"a": 1.0, "b": 1.0, "c": 1.0}, {"a": 2.0, "b": 1.0, "c": 0.5, "d": 8.0}, {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0}]
    )
    assert np.array_equal(near, np.array([[1, 1, 1], [1, 1, 0], [1, 0, 1]], dtype=bool))
