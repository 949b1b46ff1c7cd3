"""Cursor walks and body unwrapping on recorded pages built here (bodies are made up)."""

from __future__ import annotations

import json

import pytest

from amrlake.sources import pages as page_ops
from builders import pages, pathogens


def body(n: int, start: int = 0, wrapped: bool = False) -> str:
    items = [{"id": str(start + i), "genome_id": f"573.{start + i}", "taxon_id": 573} for i in range(n)]
    return json.dumps({"data": items} if wrapped else items, indent=1)


def walk(spark, rows):
    out = page_ops.walk_pages(pages(spark, rows)).orderBy("step").collect()
    audit = page_ops.crawl_page_audit(pages(spark, rows)).collect()
    return out, audit[0]


def test_chain_ends_on_repeated_cursor(spark):
    rows = [
        {"cursor": "*", "next_cursor": "a", "body": body(2)},
        {"cursor": "a", "next_cursor": "b", "body": body(2, 2, wrapped=True)},
        {"cursor": "b", "next_cursor": "b", "body": body(1, 4)},
    ]
    out, audit = walk(spark, rows)
    assert [r.cursor for r in out if r.taken] == ["*", "a", "b"]
    assert (audit.pages_recorded, audit.pages_visited, audit.stop_reason) == (3, 3, "same_cursor")


def test_return_to_start_is_a_revisit(spark):
    rows = [
        {"cursor": "*", "next_cursor": "a", "body": body(1)},
        {"cursor": "a", "next_cursor": "*", "body": body(1, 1)},
    ]
    out, audit = walk(spark, rows)
    assert [r.cursor for r in out if r.taken] == ["*", "a"]
    assert audit.stop_reason == "previous_cursor"


def test_revisit_of_an_older_page(spark):
    rows = [
        {"cursor": "*", "next_cursor": "a", "body": body(1)},
        {"cursor": "a", "next_cursor": "b", "body": body(1, 1)},
        {"cursor": "b", "next_cursor": "*", "body": body(1, 2)},
    ]
    _, audit = walk(spark, rows)
    assert (audit.pages_visited, audit.stop_reason) == (3, "revisit")


def test_missing_header_and_unknown_cursor(spark):
    out, audit = walk(spark, [{"cursor": "*", "next_cursor": None, "body": body(3)}])
    assert (sum(r.taken for r in out), audit.stop_reason) == (1, "no_header")
    out, audit = walk(spark, [{"cursor": "*", "next_cursor": "zz", "body": body(3)}])
    assert (audit.pages_visited, audit.stop_reason) == (1, "unknown_cursor")


@pytest.mark.parametrize("empty", ["[]", '{"data": []}', "{}"])
def test_empty_page_stops_without_records(spark, empty):
    rows = [
        {"cursor": "*", "next_cursor": "a", "body": body(2)},
        {"cursor": "a", "next_cursor": "b", "body": empty},
        {"cursor": "b", "next_cursor": None, "body": body(2, 5)},
    ]
    out, audit = walk(spark, rows)
    assert [r.cursor for r in out if r.taken] == ["*"]
    assert (audit.pages_visited, audit.stop_reason) == (2, "empty")


def test_failed_page_ends_the_crawl(spark):
    rows = [
        {"cursor": "*", "next_cursor": "a", "body": body(2)},
        {"cursor": "a", "status": 500, "next_cursor": None, "body": '{"error": "made-up failure"}'},
    ]
    _, audit = walk(spark, rows)
    assert (audit.pages_visited, audit.stop_reason) == (2, "failed")
    summary = page_ops.crawl_summary(pages(spark, rows), pathogens(spark)).collect()
    assert [(r.pages, r.records, r.failed) for r in summary] == [(1, 2, True)]


def test_no_start_page(spark):
    _, audit = walk(spark, [{"cursor": "a", "next_cursor": None, "body": body(1)}])
    assert (audit.pages_visited, audit.stop_reason) == (0, "unknown_cursor")


def test_repeated_recorded_page_counts_once(spark):
    rows = [
        {"page_id": 1, "cursor": "*", "next_cursor": None, "body": body(2)},
        {"page_id": 1, "cursor": "*", "next_cursor": None, "body": body(2)},
    ]
    scan = page_ops.paged_scan(pages(spark, rows), pathogens(spark))
    assert scan.count() == 2
    assert page_ops.unwrap_pages(pages(spark, rows)).count() == 2


def test_field_texts_follow_json_types(spark):
    item = {
        "id": "r1",
        "taxon_id": 573.0,
        "measurement_value": 4,
        "pmid": [101, 102],
        "date_inserted": None,
        "unknown_field": {"x": 1},
        "evidence": "Laboratory Method",
    }
    rows = [{"cursor": "*", "next_cursor": None, "body": json.dumps({"data": [item]}, indent=2)}]
    (row,) = page_ops.paged_scan(pages(spark, rows), pathogens(spark)).collect()
    assert (row.position, row.id, row.taxon_id, row.measurement_value, row.pmid, row.date_inserted, row.genome_id) == (
        0,
        "r1",
        "573.0",
        "4",
        "[101,102]",
        None,
        None,
    )
    assert "unknown_field" not in row.asDict()


def test_crawls_of_unconfigured_taxa_are_left_out(spark):
    rows = [{"crawl_id": 9, "taxon_id": 562, "cursor": "*", "next_cursor": None, "body": body(2)}]
    assert page_ops.paged_scan(pages(spark, rows), pathogens(spark)).count() == 0
    assert page_ops.crawl_page_audit(pages(spark, rows)).count() == 1
