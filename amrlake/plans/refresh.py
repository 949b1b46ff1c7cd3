"""The scheduled refresh: download or replay, load, metadata, enriched view and reports, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.operators import union_all
from amrlake.plans import jobs
from amrlake.sources.snapshots import read_snapshots
from amrlake.sources.storage import replace_table
from amrlake.sources.tables import Tables


def replay_refresh(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Refresh from recorded pages and fetched metadata; see :func:`refresh_from_snapshots` for the result."""
    snapshots = f"{folder}/snapshots"
    ingested = jobs.run_ingest(spark, tables.api_pages, tables.pathogens, snapshots, f"{folder}/work")
    checks = {"crawls": ingested.crawls, "ingest_summary": ingested.per_pathogen}
    return refresh_from_snapshots(spark, tables, folder, snapshots, checks, fetched=tables.genome_metadata)


def live_refresh(
    spark: SparkSession, tables: Tables, folder: str, transport, snapshots: str | None, page_options: dict
) -> DataFrame:
    """Refresh from the services: all records of the configured pathogens, then the metadata of their isolates.

    ``transport`` answers metadata requests (:class:`amrlake.sources.keyed_fetch.HttpTransport`), and
    ``page_options`` go to the paged download (``base_url`` at least).  Snapshots of earlier downloads in
    ``snapshots`` are loaded too, each record in its latest version.
    """
    snapshots = snapshots or f"{folder}/snapshots"
    taxa = [row.taxon_id for row in tables.pathogens.select("taxon_id").distinct().collect()]  # a short configured list
    checks = {"ingest_summary": jobs.run_download(spark, tables.pathogens, snapshots, taxa, **page_options)}
    return refresh_from_snapshots(spark, tables, folder, snapshots, checks, transport=transport, latest_only=True)


def refresh_from_snapshots(
    spark: SparkSession,
    tables: Tables,
    folder: str,
    snapshots: str,
    checks: dict[str, DataFrame],
    fetched: DataFrame | None = None,
    transport=None,
    latest_only: bool = False,
) -> DataFrame:
    """Load stored snapshots, build metadata and view, and write the reports under ``folder``.

    Returns one row per stored output with its row count and folder.  The checks that each stage
    reports (file yields, empty fields, country coverage), and those given, are outputs too, named
    ``check_...``.
    """
    loaded = jobs.run_load(spark, snapshots, tables.pathogens, f"{folder}/records", latest_only)
    metadata, enriched = jobs.run_enrich(spark, loaded.records, f"{folder}/metadata", fetched=fetched, transport=transport)
    exported = jobs.write_reports(spark, loaded.records, tables.drug_panels, f"{folder}/reports")
    checks = {
        **checks,
        "file_yield": loaded.file_yield,
        "null_profile": loaded.null_profile,
        "load_check": loaded.load_check,
        "enrichment_plan": metadata.plan,
        "metadata_coverage": metadata.coverage,
        "top_metadata_countries": metadata.top_countries,
        "enrichment_coverage": enriched.coverage,
        "top_record_countries": enriched.top_countries,
    }

    def output(name: str, df: DataFrame, path: str | None) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows", F.lit(path).cast("string").alias("folder")
        )

    outputs = [
        output("snapshot_rows", read_snapshots(spark, snapshots), snapshots),
        output("records", loaded.records, f"{folder}/records"),
        output("genome_metadata", metadata.dimension, f"{folder}/metadata"),
        output("amr_enriched", enriched.view, None),
        exported.select(
            F.col("report").alias("output"), "rows", F.concat(F.lit(f"{folder}/reports/"), "report").alias("folder")
        ),
    ]
    for name, check in checks.items():
        path = f"{folder}/checks/{name}"
        outputs.append(output(f"check_{name}", replace_table(spark, check, path), path))
    return union_all(*outputs)
