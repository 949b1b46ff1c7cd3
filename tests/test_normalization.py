"""Normalization rules of the record table, on rows built here."""

from __future__ import annotations

import pytest

from amrlake.plans.records import latest_versions, load_latest_records, load_records
from builders import pathogens, raw


def normalized(spark, field, values):
    rows = [{field: v} for v in values]
    out = load_records(raw(spark, rows), pathogens(spark)).orderBy("record_id").collect()
    return out


def test_lab_filter_is_exact(spark):
    rows = [
        {"evidence": "Laboratory Method"},
        {"evidence": "Computational Method"},
        {"evidence": "laboratory method"},
        {"evidence": "Laboratory Method "},
        {"evidence": None},
    ]
    out = load_records(raw(spark, rows), pathogens(spark)).collect()
    assert [r.record_id for r in out] == ["1"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4", 4.0),
        (" 4 ", 4.0),
        ("4.0", 4.0),
        (".5", 0.5),
        ("1e2", 100.0),
        ("1.28e2", 128.0),
        ("-0.25", -0.25),
        ("8/4", None),
        (">4", None),
        ("", None),
        ("4d", None),
        ("nan", None),
        ("inf", None),
        ("1_0", None),
        ("true", None),
        ("n/a", None),
        ("0x1p2", None),
        (None, None),
    ],
)
def test_measurement_value(spark, text, expected):
    (row,) = normalized(spark, "measurement_value", [text])
    assert row.measurement_value == expected


@pytest.mark.parametrize(
    "text, taxon, organism",
    [
        ("573", 573, "Klebsiella pneumoniae"),
        ("573.0", 573, "Klebsiella pneumoniae"),
        ("573.9", 573, "Klebsiella pneumoniae"),
        ("562", 562, "Unknown"),
        ("x", None, "Unknown"),
        (None, None, "Unknown"),
        (" 1280 ", 1280, "Staphylococcus aureus"),
    ],
)
def test_taxon_and_organism(spark, text, taxon, organism):
    (row,) = normalized(spark, "taxon_id", [text])
    assert (row.taxon_id, row.organism) == (taxon, organism)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[101,102]", "101;102"),
        ("[101, 102]", "101;102"),
        ("[101]", "101"),
        ("[]", ""),
        ("101", "101"),
        ("0", None),
        ("", None),
        (None, None),
    ],
)
def test_pmid(spark, text, expected):
    (row,) = normalized(spark, "pmid", [text])
    assert row.pmid == expected


@pytest.mark.parametrize(
    "text, year",
    [
        ("2021-03-04T05:06:07.000Z", 2021),
        ("2021-99", 2021),
        ("2021-03", 2021),
        ("20210304", 2021),
        ("99", 99),
        ("n/a", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_year_inserted(spark, text, year):
    (row,) = normalized(spark, "date_inserted", [text])
    assert row.year_inserted == year


def test_text_fields_are_kept_as_sent(spark):
    rows = [{"antibiotic": "Meropenem ", "genome_id": "573.10"}, {"antibiotic": None, "genome_id": "573.1"}]
    out = load_records(raw(spark, rows), pathogens(spark)).orderBy("record_id").collect()
    assert [(r.antibiotic, r.genome_id) for r in out] == [("Meropenem ", "573.10"), (None, "573.1")]


def test_repeats_and_redeliveries_stay(spark):
    rows = [
        {"id": "a", "snapshot_file": "K_pneumoniae_amr_20240108.json"},
        {"id": "a", "snapshot_file": "K_pneumoniae_amr_20240108.json"},
        {"id": "a", "snapshot_file": "K_pneumoniae_amr_20240205.json"},
    ]
    assert load_records(raw(spark, rows), pathogens(spark)).count() == 3


def test_latest_version_wins_and_predictions_remove(spark):
    from datetime import datetime

    rows = [
        {"id": "a", "measurement_value": "1", "snapshot_file": "K_pneumoniae_amr_20240108.json"},
        {"id": "a", "measurement_value": "2", "snapshot_file": "K_pneumoniae_amr_20240205.json"},
        {"id": "b", "measurement_value": "4", "snapshot_file": "K_pneumoniae_amr_20240108.json"},
        {"id": "b", "evidence": "Computational Method", "snapshot_file": "K_pneumoniae_amr_20240205.json"},
        {"id": "c", "measurement_value": "8", "fetched_at": datetime(2024, 1, 8, 1, 0, 0)},
        {"id": "c", "measurement_value": "16", "fetched_at": datetime(2024, 1, 8, 2, 0, 0)},
        {"id": "d", "measurement_value": "32"},
        {"id": "d", "measurement_value": "32"},
    ]
    out = load_latest_records(raw(spark, rows), pathogens(spark)).orderBy("record_id").collect()
    assert [(r.record_id, r.measurement_value) for r in out] == [("a", 2.0), ("c", 16.0), ("d", 32.0)]
    assert latest_versions(raw(spark, rows)).count() == 4
