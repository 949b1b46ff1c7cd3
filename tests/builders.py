"""Small raw, metadata and page tables built by the tests themselves.

All values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from amrlake import schemas

PATHOGEN_ROWS = [
    (573, "Klebsiella pneumoniae", "K_pneumoniae"),
    (1280, "Staphylococcus aureus", "S_aureus"),
    (470, "Acinetobacter baumannii", "A_baumannii"),
    (287, "Pseudomonas aeruginosa", "P_aeruginosa"),
    (1352, "Enterococcus faecium", "E_faecium"),
    (550, "Enterobacter cloacae", "E_cloacae"),
]


def pathogens(spark):
    return spark.createDataFrame(PATHOGEN_ROWS, schemas.PATHOGENS)


def raw(spark, rows: list[dict]):
    """Raw rows from dicts; absent fields are NULL, defaults make a valid lab row."""
    defaults = {
        "id": None,
        "genome_id": "573.1",
        "genome_name": "made-up isolate",
        "taxon_id": "573",
        "antibiotic": "meropenem",
        "measurement": "=1",
        "measurement_sign": "=",
        "measurement_value": "1",
        "measurement_unit": "mg/L",
        "laboratory_typing_method": "Broth dilution",
        "evidence": "Laboratory Method",
        "pmid": None,
        "date_inserted": "2021-03-04T05:06:07.000Z",
        "snapshot_file": "K_pneumoniae_amr_20240108.json",
        "fetched_at": datetime(2024, 1, 8, 1, 0, 0),
    }
    data = []
    for i, row in enumerate(rows):
        full = {**defaults, "id": str(i + 1), **row}
        data.append(tuple(full[f] for f in schemas.AMR_RAW.fieldNames()))
    return spark.createDataFrame(data, schemas.AMR_RAW)


def records(spark, rows: list[dict]):
    """Typed records from dicts (defaults fill the rest)."""
    defaults = {
        "record_id": None,
        "genome_id": "573.1",
        "genome_name": "made-up isolate",
        "taxon_id": 573,
        "antibiotic": "meropenem",
        "measurement": "=1",
        "measurement_sign": "=",
        "measurement_value": 1.0,
        "measurement_unit": "mg/L",
        "laboratory_typing_method": "Broth dilution",
        "evidence": "Laboratory Method",
        "pmid": None,
        "date_inserted": "2021-03-04T05:06:07.000Z",
        "organism": "Klebsiella pneumoniae",
        "year_inserted": 2021,
    }
    data = []
    for i, row in enumerate(rows):
        full = {**defaults, "record_id": str(i + 1), **row}
        data.append(tuple(full[f] for f in schemas.RECORD_COLUMNS))
    return spark.createDataFrame(data, schemas.RECORDS)


def metadata(spark, rows: list[dict]):
    defaults = {f: None for f in schemas.GENOME_METADATA.fieldNames()}
    defaults["fetched_at"] = datetime(2024, 2, 1, 0, 0, 0)
    data = [tuple({**defaults, **row}[f] for f in schemas.GENOME_METADATA.fieldNames()) for row in rows]
    return spark.createDataFrame(data, schemas.GENOME_METADATA)


def pages(spark, rows: list[dict]):
    defaults = {
        "page_id": None,
        "crawl_id": 1,
        "taxon_id": 573,
        "cursor": "*",
        "status": 200,
        "next_cursor": None,
        "body": "[]",
        "fetched_at": datetime(2024, 1, 8, 1, 0, 0),
    }
    data = []
    for i, row in enumerate(rows):
        full = {**defaults, "page_id": i + 1, **row}
        data.append(tuple(full[f] for f in schemas.API_PAGES.fieldNames()))
    return spark.createDataFrame(data, schemas.API_PAGES)
