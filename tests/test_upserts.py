"""Keyed merges: corrections replace, predictions remove, replays change nothing."""

from __future__ import annotations

from datetime import datetime

from amrlake.plans import upserts
from amrlake.plans.records import load_latest_records
from amrlake.session import run_folder
from amrlake.sources.storage import VersionedTable
from builders import metadata, pathogens, raw

DAY1 = "K_pneumoniae_amr_20240108.json"
DAY2 = "K_pneumoniae_amr_20240205.json"


def rows(spark):
    return raw(
        spark,
        [
            {"id": "a", "measurement_value": "1", "snapshot_file": DAY1},
            {"id": "b", "measurement_value": "2", "snapshot_file": DAY1},
            {"id": "a", "measurement_value": "4", "snapshot_file": DAY2, "fetched_at": datetime(2024, 2, 5)},
            {"id": "b", "evidence": "Computational Method", "snapshot_file": DAY2, "fetched_at": datetime(2024, 2, 5)},
            {"id": "c", "measurement_value": "8", "snapshot_file": DAY2, "fetched_at": datetime(2024, 2, 5)},
        ],
    )


def values(df):
    return sorted((r.record_id, r.measurement_value) for r in df.collect())


def test_day_by_day_merge_equals_latest_records(spark):
    folder = run_folder(spark, "test-upsert")
    table = upserts.upsert_records(spark, rows(spark), pathogens(spark), folder)
    assert values(table) == [("a", 4.0), ("c", 8.0)]
    assert values(table) == values(load_latest_records(rows(spark), pathogens(spark)))


def test_remerging_and_replaying_change_nothing(spark):
    folder = run_folder(spark, "test-upsert")
    upserts.upsert_records(spark, rows(spark), pathogens(spark), folder)
    before = values(upserts.stored_records(spark, pathogens(spark), folder))
    upserts.merge_snapshot_day(spark, rows(spark), "20240205", [DAY2], folder)
    upserts.merge_snapshot_day(spark, rows(spark), "20240108", [DAY1], folder)
    assert values(upserts.stored_records(spark, pathogens(spark), folder)) == before


def test_merging_a_day_writes_that_day_only(spark):
    folder = run_folder(spark, "test-upsert")
    upserts.upsert_records(spark, rows(spark), pathogens(spark), folder)
    written = upserts.merge_snapshot_day(spark, rows(spark), "20240205", [DAY2], folder)
    assert {r.snapshot_file for r in spark.read.parquet(written).collect()} == {DAY2}
    versions = {day: len(VersionedTable(spark, f"{folder}/day={day}").versions()) for day in ("20240108", "20240205")}
    assert versions == {"20240108": 1, "20240205": 2}


def test_a_part_of_a_day_keeps_the_rest_of_it(spark):
    folder = run_folder(spark, "test-upsert")
    upserts.upsert_records(spark, rows(spark), pathogens(spark), folder)
    before = values(upserts.stored_records(spark, pathogens(spark), folder))
    upserts.merge_snapshot_day(spark, rows(spark).where("id = 'a'"), "20240205", [DAY2], folder)
    assert values(upserts.stored_records(spark, pathogens(spark), folder)) == before


def test_metadata_latest_fetch_wins_even_with_null(spark):
    fetched = metadata(
        spark,
        [
            {"genome_id": "g", "isolation_country": "Kenya", "fetched_at": datetime(2024, 1, 1)},
            {"genome_id": "g", "isolation_country": None, "fetched_at": datetime(2024, 3, 1)},
            {"genome_id": "h", "isolation_country": "Peru", "fetched_at": datetime(2024, 1, 1)},
        ],
    )
    folder = run_folder(spark, "test-upsert-meta")
    first = sorted((r.genome_id, r.isolation_country) for r in upserts.upsert_genome_metadata(spark, fetched, folder).collect())
    assert first == [("g", None), ("h", "Peru")]
    again = sorted((r.genome_id, r.isolation_country) for r in upserts.upsert_genome_metadata(spark, fetched, folder).collect())
    assert again == first
    older = metadata(spark, [{"genome_id": "g", "isolation_country": "Ghana", "fetched_at": datetime(2023, 1, 1)}])
    merged = sorted((r.genome_id, r.isolation_country) for r in upserts.upsert_genome_metadata(spark, older, folder).collect())
    assert merged == first
