"""Streaming jobs over a landing folder built here, stopped and restarted between batches."""

from __future__ import annotations

from datetime import datetime

import pytest

from amrlake import schemas
from amrlake.plans.records import load_records
from amrlake.session import run_folder
from amrlake.streaming import enrichment, jobs
from builders import pathogens, raw

# Made-up deliveries over three fetch days; ids repeat across days and within a day.
ROWS = [
    {"id": "a", "genome_id": "573.1", "fetched_at": datetime(2024, 1, 8, 1), "measurement_value": "1"},
    {"id": "b", "genome_id": "573.1", "fetched_at": datetime(2024, 1, 8, 2), "evidence": "Computational Method"},
    {"id": "c", "genome_id": None, "fetched_at": datetime(2024, 1, 8, 3)},
    {"id": "c", "genome_id": None, "fetched_at": datetime(2024, 1, 8, 3)},
    {"id": "a", "genome_id": "573.1", "fetched_at": datetime(2024, 2, 5, 1), "measurement_value": "2"},
    {"id": "b", "genome_id": "573.1", "fetched_at": datetime(2024, 2, 5, 2)},
    {"id": "d", "genome_id": "1280.9", "taxon_id": "1280", "fetched_at": datetime(2024, 2, 5, 3), "date_inserted": "1999"},
    {"id": "e", "genome_id": "1280.9", "taxon_id": "1280", "fetched_at": datetime(2024, 3, 4, 1), "measurement_value": "x"},
    {"id": "f", "genome_id": "573.2", "fetched_at": datetime(2024, 3, 4, 2), "evidence": None},
]


def as_text(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*schemas.RECORD_COLUMNS).collect())


def land_day(spark, landing, rows, day):
    part = [r for r in rows if r["fetched_at"].strftime("%Y%m%d") == day]
    raw(spark, part).coalesce(1).write.parquet(f"{landing}/day={day}")


@pytest.fixture
def run(spark):
    folder = run_folder(spark, "test-stream")
    return folder, f"{folder}/landing/*"


def stream_twice(spark, folder, job):
    land_day(spark, f"{folder}/landing", ROWS, "20240108")
    job()
    land_day(spark, f"{folder}/landing", ROWS, "20240205")
    land_day(spark, f"{folder}/landing", ROWS, "20240304")
    return job()


def test_load_records_equals_batch_load(spark, run):
    folder, source = run
    out = stream_twice(
        spark,
        folder,
        lambda: jobs.stream_load_records(spark, source, pathogens(spark), f"{folder}/t", f"{folder}/ck", 1),
    )
    expected = load_records(raw(spark, ROWS), pathogens(spark))
    assert as_text(out) == as_text(expected)


def test_organism_counts(spark, run):
    folder, source = run
    out = stream_twice(
        spark,
        folder,
        lambda: jobs.stream_organism_counts(spark, source, pathogens(spark), f"{folder}/o", f"{folder}/ck", 1),
    )
    assert sorted((r.organism, r.records, r.isolates) for r in out.collect()) == [
        ("Klebsiella pneumoniae", 5, 1),
        ("Staphylococcus aureus", 2, 1),
    ]


def test_snapshot_day_counts(spark, run):
    folder, source = run
    out = stream_twice(
        spark,
        folder,
        lambda: jobs.stream_snapshot_day_counts(spark, source, pathogens(spark), f"{folder}/o", f"{folder}/ck", 1),
    )
    got = sorted((str(r.fetch_day), r.organism, r.records, r.new_ids) for r in out.collect())
    assert got == [
        ("2024-01-08", "Klebsiella pneumoniae", 3, 2),
        ("2024-02-05", "Klebsiella pneumoniae", 2, 0),
        ("2024-02-05", "Staphylococcus aureus", 1, 1),
        ("2024-03-04", "Staphylococcus aureus", 1, 1),
    ]


def test_dedup_writes_each_first_delivery_once(spark, run):
    folder, source = run
    out = stream_twice(
        spark,
        folder,
        lambda: jobs.stream_dedup_records(spark, source, f"{folder}/o", f"{folder}/ck", 1),
    )
    got = sorted((r.record_id, r.first_snapshot_file, r.deliveries, r.measurement_value) for r in out.collect())
    assert got == [
        ("a", "K_pneumoniae_amr_20240108.json", 2, 1.0),
        ("c", "K_pneumoniae_amr_20240108.json", 2, 1.0),
        ("d", "K_pneumoniae_amr_20240108.json", 1, 1.0),
        ("e", "K_pneumoniae_amr_20240108.json", 1, None),
    ]
    firsts = spark.read.parquet(f"{folder}/o/firsts")
    assert firsts.count() == firsts.select("record_id").distinct().count()


@pytest.mark.parametrize("job", ["dedup", "first deliveries"])
def test_a_micro_batch_updates_the_state_of_each_id_once(spark, run, monkeypatch, job):
    folder, source = run
    progress = []

    def run_and_watch(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        progress.extend(query.recentProgress)

    for day in ("20240108", "20240205", "20240304"):
        land_day(spark, f"{folder}/landing", ROWS, day)
    if job == "dedup":
        monkeypatch.setattr(jobs, "run_available", run_and_watch)
        jobs.stream_dedup_records(spark, source, f"{folder}/o", f"{folder}/ck", 1)
    else:
        monkeypatch.setattr(enrichment, "run_available", run_and_watch)
        enrichment._log_first_deliveries(spark, source, f"{folder}/o", f"{folder}/ck", 1)
    # Three ids on the first day, three on the second and two on the third.
    assert [p.stateOperators[0].numRowsUpdated for p in progress if p.numInputRows] == [3, 3, 2]
