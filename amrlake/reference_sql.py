"""Reference SQL for the queries, as DuckDB statements over the source tables.

Each ``amrlake/sql/<query>.sql`` file states a query's result independently of
the DataFrame code, over views named like the source tables (``amr_raw``,
``genome_metadata``, ``api_pages``, ``pathogens``, ``drug_panels``, ``regions``).
Files may use these shared relations, defined in the files starting with ``_``:

* ``latest_raw``: each raw id's latest version;
* ``records`` / ``latest_records``: laboratory rows (of ``amr_raw`` or of
  ``latest_raw``) normalized into the record table's columns;
* ``delivered_records``: laboratory rows, one per id and snapshot file, with ``delivered_at``;
* ``latest_meta``: each isolate's latest metadata fetch;
* ``enriched``: records left-joined to ``latest_meta``;
* ``isolate_mics``: each isolate's median MIC per antibiotic, with its latest metadata;
* ``labelled_raw``: every raw row with its organism label and UTC fetch day;
* ``walk``: every page each crawl's cursor walk visits (a recursive query);
* ``downloaded_records``: the laboratory records of all pages taken by the walks.

:func:`statement` inlines them as common table expressions, so every
statement is self-contained.  Tests compare each query with its statement.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("amrlake.sql").joinpath(name).read_text(encoding="utf-8").strip().rstrip(";")


def _shared() -> list[tuple[str, str]]:
    records = _read("_records_from.sql")
    delivered = records.replace("r.id AS record_id,", "r.id AS record_id, r.snapshot_file, r.fetched_at AS delivered_at,")
    return [
        ("latest_raw", _read("_latest_raw.sql")),
        ("records", records.replace("FROM SOURCE AS r", "FROM amr_raw AS r")),
        ("latest_records", records.replace("FROM SOURCE AS r", "FROM latest_raw AS r")),
        ("deliveries", "SELECT DISTINCT ON (id, snapshot_file) * FROM amr_raw WHERE evidence = 'Laboratory Method'"),
        ("delivered_records", delivered.replace("FROM SOURCE AS r", "FROM deliveries AS r")),
        ("latest_meta", _read("_latest_meta.sql")),
        ("enriched", _read("_enriched.sql")),
        ("isolate_mics", _read("_isolate_mics.sql")),
        ("labelled_raw", _read("_labelled_raw.sql")),
        ("walk", _read("_walk.sql")),
        ("downloaded", _read("paged_scan.sql")),
        ("downloaded_records", records.replace("FROM SOURCE AS r", "FROM downloaded AS r")),
    ]


def statement(name: str) -> str:
    """The self-contained DuckDB statement for one query."""
    body = _read(f"{name}.sql")
    ctes = ",\n".join(f"{shared} AS (\n{sql}\n)" for shared, sql in _shared())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def statements() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files("amrlake.sql").iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    )
    return {name: statement(name) for name in names}
