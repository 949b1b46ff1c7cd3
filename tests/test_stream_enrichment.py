"""Records and metadata streamed in different orders, with a stop after every landed file."""

from __future__ import annotations

from datetime import datetime

import pytest

from amrlake.session import run_folder
from amrlake.streaming.enrichment import stream_enrich_records, waiting_records
from builders import metadata, pathogens, raw

# Made-up deliveries.  "tied" comes in two files of the same time, the smaller name landing later.
RECORDS = [
    [
        {"id": "known", "genome_id": "573.1", "fetched_at": datetime(2024, 1, 8)},
        {"id": "late", "genome_id": "573.2", "fetched_at": datetime(2024, 1, 8)},
        {"id": "too late", "genome_id": "573.3", "fetched_at": datetime(2024, 1, 8)},
        {"id": "no isolate", "genome_id": None, "fetched_at": datetime(2024, 1, 8)},
        {"id": "predicted first", "evidence": "Computational Method", "fetched_at": datetime(2024, 1, 8)},
        {"id": "tied", "genome_id": "573.2", "fetched_at": datetime(2024, 1, 9), "snapshot_file": "b_amr_20240109.json"},
    ],
    [{"id": "tied", "genome_id": "573.1", "fetched_at": datetime(2024, 1, 9), "snapshot_file": "a_amr_20240109.json"}],
    [
        {"id": "known", "genome_id": "573.2", "fetched_at": datetime(2024, 3, 4)},
        {"id": "predicted first", "fetched_at": datetime(2024, 3, 4)},
        {"id": "last", "genome_id": "573.9", "fetched_at": datetime(2024, 3, 4)},
    ],
]
FETCHES = [
    [
        {"genome_id": "573.1", "isolation_country": "old", "fetched_at": datetime(2023, 5, 1)},
        {"genome_id": "573.1", "isolation_country": "current", "fetched_at": datetime(2024, 1, 8)},
    ],
    [
        {"genome_id": "573.1", "isolation_country": "newer", "fetched_at": datetime(2024, 1, 20)},
        {"genome_id": "573.2", "isolation_country": "after 28 days", "fetched_at": datetime(2024, 2, 5)},
        {"genome_id": "573.3", "isolation_country": "after 29 days", "fetched_at": datetime(2024, 2, 6)},
    ],
]
PASSED = {
    "known": ("573.1", "current"),
    "late": ("573.2", "after 28 days"),
    "too late": ("573.3", None),
    "no isolate": (None, None),
    "tied": ("573.1", "current"),
}


def found(rows):
    got = [(r.record_id, (r.genome_id, r.isolation_country)) for r in rows.collect()]
    assert len(got) == len(dict(got))
    return dict(got)


@pytest.mark.parametrize("order", ["rrrmm", "mmrrr", "rmrmr"])
def test_the_order_of_arrival_changes_nothing(spark, order):
    folder = run_folder(spark, "test-stream-enrichment")
    waiting = {"r": list(RECORDS), "m": list(FETCHES)}
    before = {}
    for at, kind in enumerate(order):
        rows = (raw if kind == "r" else metadata)(spark, waiting[kind].pop(0))
        rows.coalesce(1).write.parquet(f"{folder}/{kind}/part={at}")
        passed = found(
            stream_enrich_records(
                spark, f"{folder}/r/*", f"{folder}/m/*", pathogens(spark), f"{folder}/out", f"{folder}/checkpoint"
            )
        )
        assert before.items() <= passed.items()
        before = passed
    assert passed == PASSED
    assert found(waiting_records(spark, pathogens(spark), f"{folder}/out")) == {"last": ("573.9", None)}
