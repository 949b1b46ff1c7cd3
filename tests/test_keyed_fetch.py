"""Batched metadata fetches against a fake in-memory service."""

from __future__ import annotations

from amrlake.plans.jobs import build_metadata
from amrlake.session import run_folder
from amrlake.sources.keyed_fetch import fetch_by_keys
from builders import records


class FakeService:
    """Answers with made-up metadata for known ids; records the size of every request."""

    def __init__(self, known: dict[str, dict], log_path: str):
        self.known = known
        self.log_path = log_path

    def fetch(self, ids, fields):
        with open(self.log_path, "a", encoding="utf-8") as log:
            log.write(f"{len(ids)}\n")
        return [dict(self.known[i], genome_id=i) for i in ids if i in self.known]


def test_batches_of_at_most_200(spark, tmp_path):
    ids = [f"573.{i}" for i in range(401)]
    keys = spark.createDataFrame([(i,) for i in ids], "genome_id string").coalesce(1)
    log = tmp_path / "requests.txt"
    service = FakeService({i: {"isolation_country": "Kenya"} for i in ids[:10]}, str(log))
    rows = fetch_by_keys(keys, service, batch=200).collect()
    assert len(rows) == 10
    sizes = sorted(int(x) for x in log.read_text().split())
    assert sizes == [1, 200, 200]


def test_absent_fields_are_null_and_unknown_ids_give_nothing(spark, tmp_path):
    keys = spark.createDataFrame([("a",), ("b",)], "genome_id string")
    service = FakeService({"a": {"isolation_country": "Peru", "extra": 1}}, str(tmp_path / "log.txt"))
    (row,) = fetch_by_keys(keys, service).collect()
    assert (row.genome_id, row.isolation_country, row.host_group) == ("a", "Peru", None)


def test_metadata_build_with_a_service(spark, tmp_path):
    recs = records(spark, [{"genome_id": "g1"}, {"genome_id": "g1"}, {"genome_id": "g2"}, {"genome_id": None}])
    service = FakeService({"g1": {"isolation_country": "Kenya"}}, str(tmp_path / "log.txt"))
    result = build_metadata(spark, recs, run_folder(spark, "test-metadata"), transport=service)
    assert [r.genome_id for r in result.dimension.collect()] == ["g1"]
    plan = result.plan.collect()[0]
    assert (plan.unique_ids, plan.batches) == (2, 1)
