"""The paged data source follows the same chain rules as the recorded-page walk."""

from __future__ import annotations

import json

from amrlake.sources import paged_api
from amrlake.sources.pages import paged_scan
from builders import pages, pathogens


def test_download_matches_the_recorded_walk(spark, tmp_path):
    # Made-up pages: taxon 573 pages twice then repeats its cursor; taxon 1280 has one page.
    recorded = [
        {"crawl_id": 1, "taxon_id": 573, "cursor": "*", "next_cursor": "a",
         "body": json.dumps([{"id": "1", "taxon_id": 573, "pmid": [1, 2]}, {"id": "2", "measurement_value": 4.0}])},
        {"crawl_id": 1, "taxon_id": 573, "cursor": "a", "next_cursor": "a",
         "body": json.dumps({"data": [{"id": "3", "genome_id": "573.10"}]})},
        {"crawl_id": 2, "taxon_id": 1280, "cursor": "*", "next_cursor": None,
         "body": json.dumps([{"id": "4", "evidence": "Laboratory Method"}])},
    ]
    path = tmp_path / "pages.json"
    path.write_text(json.dumps({
        f"{p['taxon_id']}|{p['cursor']}": {"status": 200, "next_cursor": p["next_cursor"], "body": p["body"]}
        for p in recorded
    }))
    got = paged_api.download(
        spark, [573, 1280], transport="recorded_transport:make", recorded_pages=str(path), pause=0
    )
    expected = paged_scan(pages(spark, recorded), pathogens(spark))
    fields = ["cursor", "position", "id", "genome_id", "taxon_id", "measurement_value", "pmid", "evidence"]
    assert sorted(tuple(r) for r in got.select(*fields).collect()) == sorted(
        tuple(r) for r in expected.select(*fields).collect()
    )
    assert got.rdd.getNumPartitions() == 2


class MetadataService:
    """Answers every id with made-up metadata."""

    def fetch(self, ids, fields):
        return [{"genome_id": i, "isolation_country": "Kenya"} for i in ids]


def test_live_refresh_goes_from_the_services_to_the_reports(spark, sf_small, tmp_path):
    from amrlake.plans.refresh import live_refresh
    from amrlake.session import run_folder
    from amrlake.sources.tables import Tables

    # Made-up pages for one taxon; the service knows none of the others.
    record = {"taxon_id": 573, "evidence": "Laboratory Method", "measurement_value": 0.50, "antibiotic": "meropenem"}
    bodies = [[{"id": "1", "genome_id": "573.1", **record}], [{"id": "2", "genome_id": "573.2", **record}]]
    path = tmp_path / "pages.json"
    path.write_text(json.dumps({
        "573|*": {"status": 200, "next_cursor": "a", "body": json.dumps(bodies[0])},
        "573|a": {"status": 200, "next_cursor": None, "body": json.dumps(bodies[1])},
    }))
    options = {"transport": "recorded_transport:make", "recorded_pages": str(path), "pause": 0, "on_error": "skip"}
    folder = run_folder(spark, "test-live")
    tables = Tables(spark, sf_small)
    outputs = live_refresh(spark, tables, folder, MetadataService(), f"{folder}/kept", page_options=options)
    rows = {r.output: r.rows for r in outputs.collect()}
    assert (rows["snapshot_rows"], rows["records"], rows["genome_metadata"], rows["amr_enriched"]) == (2, 2, 2, 2)
    assert rows["q1_records_by_organism"] == 1 and rows["check_ingest_summary"] > 1
