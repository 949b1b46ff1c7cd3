"""Stored tables that grow with their input: enriched records, metadata answers, history and JSON snapshots.

All rows are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from amrlake.plans import incremental, metadata_answers
from amrlake.plans.history import record_history
from amrlake.schemas import METADATA_RESPONSES
from amrlake.session import run_folder
from builders import metadata, pathogens, raw

DAYS = ("20240108", "20240205")


def delivered(spark, *rows):
    """Raw rows from (id, snapshot day, fields)."""
    return raw(
        spark,
        [
            {
                "id": i,
                "snapshot_file": f"K_pneumoniae_amr_{day}.json",
                "fetched_at": datetime.strptime(day, "%Y%m%d"),
                **fields,
            }
            for i, day, fields in rows
        ],
    )


def test_enriched_table_follows_corrections_removals_and_newer_metadata(spark):
    first, second = DAYS
    everything = delivered(
        spark,
        ("1", first, {"genome_id": "573.1"}),
        ("2", first, {"genome_id": "573.2"}),
        ("3", first, {"genome_id": "573.3"}),
        ("2", second, {"genome_id": "573.2", "measurement_value": "8"}),
        ("3", second, {"genome_id": "573.3", "evidence": "Computational Method"}),
        ("4", second, {"genome_id": None}),
    )
    fetched = metadata(
        spark,
        [
            {"genome_id": "573.1", "isolation_country": "Kenya", "fetched_at": datetime(2024, 1, 2)},
            {"genome_id": "573.1", "isolation_country": "Peru", "fetched_at": datetime(2024, 1, 20)},
            {"genome_id": "573.2", "isolation_country": "Japan", "fetched_at": datetime(2024, 3, 1)},
        ],
    )
    folder = run_folder(spark, "test-enriched")

    def table(upto: str | None = None, since: str | None = None) -> set:
        rows, known = everything, fetched
        if upto:
            rows = rows.where(f"snapshot_file like '%{upto}.json'")
            known = known.where("fetched_at < '2024-01-09'")
        result = incremental.refresh_pending(spark, rows, known, pathogens(spark), folder, since)
        return {(r.record_id, r.measurement_value, r.isolation_country) for r in result.collect()}

    assert table(upto=first) == {("1", 1.0, "Kenya"), ("2", 1.0, None), ("3", 1.0, None)}
    final = {("1", 1.0, "Peru"), ("2", 8.0, "Japan"), ("4", 1.0, None)}
    assert table() == final
    days = incremental._stored_days(spark, f"{folder}/enriched")
    assert table() == final and incremental._stored_days(spark, f"{folder}/enriched") == days  # nothing left to do
    assert table(since=second) == final
    assert table(since=first) == final


ANSWERS = [
    (1, 1, ["573.1", "573.2"], 200, '[{"genome_id": "573.1", "collection_date": 2019}, {"genome_id": "573.', datetime(2024, 1, 1)),
    (1, 2, ["573.1", "573.2"], 200, '[{"genome_id": "573.1", "collection_date": 2019}, {"host_name": "x"}]', datetime(2024, 1, 2)),
    (2, 1, ["573.1"], 200, '{"data": [{"genome_id": "573.1", "host_name": "a"}, {"genome_id": "573.1", "host_name": "b"}]}', datetime(2024, 1, 3)),
    (3, 1, ["573.3"], 200, '{"error": "query too long"}', datetime(2024, 1, 4)),
    (3, 2, ["573.3"], 503, '[{"genome_id": "573.3"}]', datetime(2024, 1, 5)),
    (4, 1, ["573.4"], 200, "[]", datetime(2024, 1, 6)),
]


@pytest.mark.parametrize("steps", [[ANSWERS], [[a] for a in ANSWERS], [[a] for a in reversed(ANSWERS)], [ANSWERS, ANSWERS[:2]]])
def test_metadata_answers_give_the_same_table_in_any_steps(spark, steps):
    folder = run_folder(spark, "test-answers")
    for step in steps:
        answers = spark.createDataFrame(step, METADATA_RESPONSES)
        stored = metadata_answers.merge_answers(spark, answers, f"{folder}/metadata")
        still_open = metadata_answers.merge_open_requests(spark, answers, f"{folder}/requests")
    assert [(r.genome_id, r.host_name, r.collection_date, r.batch_id) for r in stored.collect()] == [("573.1", "b", None, 2)]
    assert [(r.batch_id, r.genome_ids) for r in still_open.collect()] == [(3, ["573.3"])]


def test_history_opens_a_version_only_when_content_changes(spark):
    days = ["20240108", "20240205", "20240304", "20240401"]
    rows = delivered(spark, *(("7", day, {"measurement_value": v, "pmid": None}) for day, v in zip(days, ["1", "1", "2", "1"])))
    found = record_history(rows.union(rows)).orderBy("version").collect()
    assert [(r.version, f"{r.valid_from:%Y%m%d}", r.valid_to and f"{r.valid_to:%Y%m%d}", r.measurement_value) for r in found] == [
        (1, days[0], days[2], "1"),
        (2, days[2], days[3], "2"),
        (3, days[3], None, "1"),
    ]


def test_refresh_moves_whole_rows_only_for_the_fetched_isolates(spark):
    folder = run_folder(spark, "test-enriched")
    rows = delivered(
        spark,
        ("1", DAYS[0], {"genome_id": "573.1"}),
        ("2", DAYS[0], {"genome_id": "573.2"}),
        (None, DAYS[0], {"genome_id": "573.1"}),
        ("1", DAYS[1], {"genome_id": "573.2"}),
    )
    known = metadata(spark, [{"genome_id": g, "isolation_country": "Peru", "fetched_at": datetime(2024, 3, 1)} for g in ("573.1",)])
    result = incremental.refresh_pending(spark, rows, known, pathogens(spark), folder)
    assert {(r.record_id, r.genome_id, r.isolation_country) for r in result.collect()} == {
        ("1", "573.2", None),
        ("2", "573.2", None),
        (None, "573.1", "Peru"),
    }
    of_one = incremental.enriched_table(spark, folder, isolates=known)
    assert [(r.record_id, r.isolation_country) for r in of_one.collect()] == [(None, "Peru")]
    # The last change of a record is found by a hash aggregation of ids and days, not by sorting whole rows.
    assert "SortAggregate" not in of_one._jdf.queryExecution().executedPlan().toString()
