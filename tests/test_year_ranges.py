"""Ranges of years answered from stored summaries, against the records themselves."""

from __future__ import annotations

import os

import pytest

from amrlake import queries
from amrlake.operators import DEFAULT_SELECTION
from amrlake.plans import year_ranges
from amrlake.plans.records import records_at
from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_range_matches_the_records(spark, folder):
    root = os.path.join(data_root(), folder)
    records = DEFAULT_SELECTION.apply(records_at(spark, root)).toPandas()
    found = queries.any_window_summary(spark, root).toPandas()
    years = range(records["year_inserted"].min(), records["year_inserted"].max() + 1)
    rows = {(r.first_year, r.last_year, r.organism, r.antibiotic): r for r in found.itertuples()}
    assert len(rows) == len(found)
    expected = 0
    for first in years[::4]:
        for last in years[years.index(first) :: 3]:
            inside = records[records["year_inserted"].between(first, last)]
            for (organism, antibiotic), group in inside.groupby(["organism", "antibiotic"], dropna=False):
                row = rows[first, last, organism, None if antibiotic != antibiotic else antibiotic]
                expected += 1
                isolates, mics = group["genome_id"].nunique(), group["measurement_value"].dropna()
                assert row.records == len(group) and abs(row.isolates - isolates) <= 0.05 * isolates
                if mics.empty:
                    assert row.median_mic != row.median_mic
                else:
                    assert row.median_mic in set(mics)
                    assert max((mics < row.median_mic).mean(), (mics > row.median_mic).mean()) <= 0.51
    chosen = found[found["first_year"].isin(years[::4]) & ((found["last_year"] - found["first_year"]) % 3 == 0)]
    assert len(chosen) == expected > 100


def test_no_records_give_no_ranges(spark, sf_small, tmp_path):
    none = year_ranges.store_year_summaries(spark, records_at(spark, sf_small).limit(0), str(tmp_path / "summaries"))
    assert year_ranges.summarize_ranges(none).count() == 0
