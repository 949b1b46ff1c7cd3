"""Stored tables, snapshots, exports and first-run builds."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace

import pytest

from amrlake import __main__ as command_line
from amrlake import queries
from amrlake.operators import Selection
from amrlake.plans import jobs
from amrlake.plans.reports import REPORT_NAMES
from amrlake.schemas import DRUG_PANELS
from amrlake.session import run_folder
from amrlake.sources.export import read_tsv
from amrlake.sources.storage import VersionedTable, read_stored
from builders import pages, pathogens, raw, records


def test_failed_crawls_are_reported(spark):
    rows = [
        {"cursor": "*", "next_cursor": "a", "body": json.dumps([{"id": "1"}])},
        {"cursor": "a", "status": 500, "body": '{"error": "made-up failure"}'},
    ]
    folder = run_folder(spark, "test-ingest")
    with pytest.raises(RuntimeError):
        jobs.run_ingest(spark, pages(spark, rows), pathogens(spark), f"{folder}/snap", f"{folder}/w", on_failure="raise")


def test_load_fails_without_snapshots_and_keeps_the_old_table(spark):
    folder = run_folder(spark, "test-load")
    first = jobs.run_load(spark, raw(spark, [{}, {"evidence": "Computational Method"}]), pathogens(spark), f"{folder}/t")
    assert first.records.count() == 1
    assert {r.snapshot_file: r.lab_records for r in first.file_yield.collect()}[None] == 1
    with pytest.raises(FileNotFoundError):
        jobs.run_load(spark, f"{folder}/no-snapshots", pathogens(spark), f"{folder}/t")
    assert VersionedTable(spark, f"{folder}/t").read().count() == 1
    check = first.load_check.collect()
    assert (check[0].organism, check[0].n) == (None, 1)


def test_reports_export(spark, tmp_path):
    recs = records(spark, [{"antibiotic": None, "measurement_value": None}, {"antibiotic": "b"}, {"antibiotic": "b"}])
    panel = spark.createDataFrame([("report", "Klebsiella pneumoniae", "b")], DRUG_PANELS)
    out = str(tmp_path / "reports")
    counts = {r.report: r.rows for r in jobs.write_reports(spark, recs, panel, out).collect()}
    assert counts["q2_top_antibiotics_per_organism"] == 2
    files = [f for f in os.listdir(f"{out}/q2_top_antibiotics_per_organism") if f.endswith(".csv")]
    text = open(f"{out}/q2_top_antibiotics_per_organism/{files[0]}", encoding="utf-8").read().splitlines()
    assert text == ["organism\tantibiotic\ttimes_tested", "Klebsiella pneumoniae\tb\t2", "Klebsiella pneumoniae\t\t1"]
    jobs.write_reports(spark, recs, panel, out)
    assert read_tsv(spark, f"{out}/q1_records_by_organism").count() == 1


def test_bootstrap_caps_each_taxon_and_runs_once(spark):
    rows = [{"genome_id": f"573.{i}", "id": f"r{i}"} for i in (3, 1, 2)] + [
        {"genome_id": None, "id": "rn"},
        {"taxon_id": "562", "id": "other"},
        {"evidence": "Computational Method", "genome_id": "573.0", "id": "pred"},
    ]
    folder = run_folder(spark, "test-bootstrap")
    n = jobs.run_bootstrap(spark, raw(spark, rows), pathogens(spark), f"{folder}/r", f"{folder}/m", cap=2)
    assert n == 2
    assert sorted(r.genome_id for r in VersionedTable(spark, f"{folder}/r").read().collect()) == ["573.1", "573.2"]
    assert VersionedTable(spark, f"{folder}/m").read().count() == 0
    again = jobs.run_bootstrap(spark, raw(spark, rows[:1]), pathogens(spark), f"{folder}/r", f"{folder}/m", cap=2)
    assert again == 2 and VersionedTable(spark, f"{folder}/r").versions() == [1]


def test_enriched_view_without_metadata(spark):
    folder = run_folder(spark, "test-view")
    recs = records(spark, [{}, {}])
    view = jobs.ensure_enriched_view(spark, recs, f"{folder}/m", name="test_view_first_run")
    assert view.count() == 2 and view.filter("isolation_country IS NOT NULL").count() == 0
    assert VersionedTable(spark, f"{folder}/m").versions() == [1]
    jobs.ensure_enriched_view(spark, recs, f"{folder}/m", name="test_view_first_run")
    assert VersionedTable(spark, f"{folder}/m").versions() == [1]


def test_bootstrap_cap_truncates_like_brute_force(spark, sf_small):
    from amrlake.plans.records import latest_records_at
    from amrlake.sources.tables import Tables

    tables = Tables(spark, sf_small)
    folder = run_folder(spark, "test-bootstrap-cap")
    jobs.run_bootstrap(spark, tables.amr_raw, tables.pathogens, f"{folder}/r", f"{folder}/m", cap=10)
    got = sorted((r.taxon_id, r.record_id) for r in VersionedTable(spark, f"{folder}/r").read().collect())
    configured = {r.taxon_id for r in tables.pathogens.collect()}
    by_taxon: dict = {}
    for r in latest_records_at(spark, sf_small).collect():
        if r.taxon_id in configured:
            by_taxon.setdefault(r.taxon_id, []).append(r)
    expected = []
    for taxon, rows in by_taxon.items():
        rows.sort(key=lambda r: (r.genome_id is None, r.genome_id or "", r.record_id))
        expected += [(taxon, r.record_id) for r in rows[:10]]
    assert got == sorted(expected)
    assert len(got) == 10 * len(by_taxon)


def test_exported_text_is_read_back_unchanged(spark):
    from amrlake.sources.export import write_tsv

    # Made-up method names with outer spaces, quotes, tabs and line breaks.
    names = ["Broth dilution", "Broth dilution ", ' "quoted" ', "two\nlines", "a\tb", "back\\slash\""]
    path = run_folder(spark, "test-tsv")
    write_tsv(spark.createDataFrame([(n,) for n in names], "name string").coalesce(1), path)
    assert [r.name for r in read_tsv(spark, path).collect()] == names


def test_load_refuses_an_empty_table(spark):
    folder = run_folder(spark, "test-empty-load")
    jobs.run_load(spark, raw(spark, [{"id": "1"}]), pathogens(spark), folder)
    try:
        jobs.run_load(spark, raw(spark, [{"id": "1"}]).limit(0), pathogens(spark), folder)
    except ValueError:
        pass
    else:
        raise AssertionError("expected the load to fail")
    assert len(VersionedTable(spark, folder).versions()) == 1


def test_refresh_stores_every_output_and_check(spark, sf_small):
    outputs = {r.output: r for r in queries.refresh_all(spark, sf_small).collect()}
    assert outputs["records"].rows == outputs["amr_enriched"].rows > 0
    assert outputs["snapshot_rows"].rows > outputs["records"].rows
    assert {name for name in outputs if name.startswith("q")} == set(REPORT_NAMES)
    totals = read_stored(spark, outputs["check_ingest_summary"].folder).where("name = 'Total'").first()
    assert totals.records == outputs["snapshot_rows"].rows
    all_files = read_stored(spark, outputs["check_file_yield"].folder).where("snapshot_file is null").first()
    assert all_files.lab_records == outputs["records"].rows


def test_command_line_passes_the_stored_table_and_selection_on(monkeypatch, capsys):
    seen = {}

    def panel(spark, root, stored=None, selection=None):
        seen.update(root=root, stored=stored, selection=selection)
        return SimpleNamespace(show=lambda *_, **__: None)

    monkeypatch.setattr(command_line, "build_session", lambda: None)
    monkeypatch.setattr(command_line.queries, "records_over_time", panel)
    monkeypatch.setattr(command_line, "query_names", lambda: ["records_over_time", "file_yield"])
    options = ["--stored", "/records", "--organism", "A b", "--organism", "C d", "--years", "2015", "2020"]
    command_line.main(["query", "records_over_time", "--root", "/data", *options])
    assert seen == {"root": "/data", "stored": "/records", "selection": Selection(("A b", "C d"), (2015, 2020))}
    with pytest.raises(SystemExit):
        command_line.main(["query", "file_yield", "--root", "/data", "--stored", "/records"])
    assert "file_yield takes no stored" in capsys.readouterr().err
