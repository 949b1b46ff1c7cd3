"""End-to-end jobs: download replay, load, metadata build, enrichment, export, first run.

Each job reads its inputs, writes its outputs as new versions of stored tables
(see :mod:`amrlake.sources.storage`) and returns the checks it reports as
DataFrames read back from what it stored, so a check always describes the data
that was actually written.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.operators import conform_schema
from amrlake.plans import quality, reports
from amrlake.plans.enrichment import empty_metadata, enrich, latest_metadata, metadata_dimension
from amrlake.plans.records import latest_versions, normalize_records
from amrlake.sources.export import read_tsv, write_tsv
from amrlake.sources.keyed_fetch import fetch_by_keys
from amrlake.sources.pages import crawl_summary, walk_pages
from amrlake.sources.paged_api import download
from amrlake.sources.snapshots import has_json_snapshots, read_json_snapshots, read_snapshots, snapshot_name, snapshot_rows, write_snapshots
from amrlake.sources.storage import VersionedTable, has_data_files

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    crawls: DataFrame
    per_pathogen: DataFrame
    failed: list[int]


def run_ingest(
    spark: SparkSession,
    pages: DataFrame,
    pathogens: DataFrame,
    snapshot_root: str,
    work_root: str,
    on_failure: str = "warn",
) -> IngestResult:
    """Replay recorded downloads into dated snapshots and summarize them.

    The walk is stored once, in a new folder under ``work_root``, and reused
    by the snapshot write and the summary.  Crawls that ended on a failed page are reported
    (``on_failure="raise"`` turns them into an error) instead of passing as
    complete downloads.
    """
    walk_path = f"{work_root.rstrip('/')}/walk-{uuid.uuid4().hex[:12]}"
    walk_pages(pages).write.mode("errorifexists").parquet(walk_path)
    walk = spark.read.parquet(walk_path)
    write_snapshots(snapshot_rows(pages, pathogens, walk), snapshot_root)
    crawls = crawl_summary(pages, pathogens, walk)
    failed = [row.crawl_id for row in crawls.filter("failed").select("crawl_id").orderBy("crawl_id").collect()]
    if failed:
        message = f"{len(failed)} crawl(s) ended on a failed page: {failed}"
        if on_failure == "raise":
            raise RuntimeError(message)
        log.warning(message)
    per_pathogen = quality.ingest_summary(read_snapshots(spark, snapshot_root), pathogens)
    return IngestResult(crawls=crawls, per_pathogen=per_pathogen, failed=failed)


def run_download(
    spark: SparkSession, pathogens: DataFrame, snapshot_root: str, taxa: list[int], **options
) -> DataFrame:
    """Download every record of the given taxa from the paged service into dated snapshots.

    One Spark task per taxon follows its cursor chain; records are stored as
    sent, one snapshot per pathogen and fetch day.  Returns the per-pathogen
    download check (zeros included, plus ``Total``) over the stored snapshots.
    """
    records = download(spark, taxa, **options)
    names = pathogens.select(F.col("taxon_id").alias("requested_taxon"), "short_name")
    rows = records.join(names, "requested_taxon", "inner").select(
        snapshot_name(F.col("short_name"), F.col("fetched_at")).alias("snapshot_file"), "fetched_at", "record"
    )
    write_snapshots(rows, snapshot_root)
    return quality.ingest_summary(read_snapshots(spark, snapshot_root), pathogens)


@dataclass
class LoadResult:
    records: DataFrame
    file_yield: DataFrame
    null_profile: DataFrame
    load_check: DataFrame


def run_load(
    spark: SparkSession, raw: DataFrame | str, pathogens: DataFrame, table_root: str, latest_only: bool = False
) -> LoadResult:
    """Rebuild the record table from raw snapshot rows and check it.

    ``raw`` is a raw DataFrame or a folder of stored or JSON snapshots.  Without any rows the
    job fails before writing, so the previous table stays in place.  The table
    is replaced in full by a new version; the checks read that version back.
    """
    if isinstance(raw, str):
        if not has_data_files(spark, raw):
            raise FileNotFoundError(f"no snapshot files under {raw}; the record table is left unchanged")
        raw = read_json_snapshots(spark, raw) if has_json_snapshots(spark, raw) else read_snapshots(spark, raw)
    if raw.isEmpty():
        raise ValueError("there are no raw rows; the record table is left unchanged")
    source = latest_versions(raw) if latest_only else raw
    # Clustering each file by year and organism lets Parquet row-group statistics skip
    # data for the panels' year and organism filters.
    table = normalize_records(source, pathogens).sortWithinPartitions("year_inserted", "organism")
    stored = spark.read.parquet(VersionedTable(spark, table_root).write(table))
    return LoadResult(
        records=stored,
        file_yield=quality.file_yield(raw),
        null_profile=quality.null_profile(stored),
        load_check=quality.load_check(stored),
    )


@dataclass
class MetadataResult:
    dimension: DataFrame
    plan: DataFrame
    coverage: DataFrame
    top_countries: DataFrame


def build_metadata(
    spark: SparkSession,
    records: DataFrame,
    table_root: str,
    fetched: DataFrame | None = None,
    transport=None,
    batch: int = 200,
    partitions: int | None = None,
) -> MetadataResult:
    """Rebuild the metadata dimension for exactly the isolates with records.

    Metadata comes from already fetched rows (``fetched``) or from a remote
    service (``transport``), asked for the distinct record keys in batches of
    at most ``batch`` ids.  Either way each isolate keeps its latest fetch, and
    the stored table is replaced in full.
    """
    if transport is not None:
        fetched = fetch_by_keys(records, transport, batch=batch, partitions=partitions)
    if fetched is None:
        raise ValueError("give fetched metadata rows or a transport")
    dimension = metadata_dimension(records, conform_schema(fetched, schemas.GENOME_METADATA))
    stored = spark.read.parquet(VersionedTable(spark, table_root).write(dimension))
    return MetadataResult(
        dimension=stored,
        plan=quality.enrichment_plan(records, batch),
        coverage=quality.metadata_coverage(stored),
        top_countries=quality.top_metadata_countries(stored),
    )


@dataclass
class EnrichResult:
    view: DataFrame
    coverage: DataFrame
    top_countries: DataFrame


ENRICHED_VIEW = "amr_enriched"


def define_enriched_view(records: DataFrame, dimension: DataFrame, name: str = ENRICHED_VIEW) -> EnrichResult:
    """Define (or replace) the enriched view by name and report its country coverage."""
    view = enrich(records, dimension)
    view.createOrReplaceTempView(name)
    return EnrichResult(
        view=view,
        coverage=quality.enrichment_coverage(records, dimension),
        top_countries=quality.top_record_countries(records, dimension),
    )


def run_enrich(
    spark: SparkSession,
    records: DataFrame,
    table_root: str,
    fetched: DataFrame | None = None,
    transport=None,
    name: str = ENRICHED_VIEW,
) -> tuple[MetadataResult, EnrichResult]:
    """Rebuild the metadata dimension, then define the enriched view over it; both with their checks."""
    metadata = build_metadata(spark, records, table_root, fetched=fetched, transport=transport)
    return metadata, define_enriched_view(records, metadata.dimension, name)


def ensure_enriched_view(
    spark: SparkSession, records: DataFrame, metadata_root: str, name: str = ENRICHED_VIEW
) -> DataFrame:
    """The enriched view, creating an empty typed metadata table and the view only if missing.

    After a first-run build there is no metadata yet; the view then keeps every
    record with NULL metadata instead of failing.
    """
    table = VersionedTable(spark, metadata_root)
    if not table.exists():
        table.write(empty_metadata(spark))
    if not spark.catalog.tableExists(name):
        enrich(records, latest_metadata(table.read())).createOrReplaceTempView(name)
    return spark.table(name)


def write_reports(spark: SparkSession, records: DataFrame, drug_panels: DataFrame, out_dir: str) -> DataFrame:
    """Export the six reports as tab-separated files; one row per report with its row count.

    The counts are read back from the written files.
    """
    out = out_dir.rstrip("/")
    counts = []
    for name, report in reports.all_reports(records, drug_panels).items():
        write_tsv(report, f"{out}/{name}")
        counts.append(read_tsv(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        ))
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


_SAMPLE_BUCKETS = 256


def bootstrap_sample(raw: DataFrame, pathogens: DataFrame, cap: int = 5000) -> DataFrame:
    """The first ``cap`` laboratory records of each configured pathogen, by isolate id then record id.

    Records are each id's latest version; rows of other or NULL taxa are left
    out.  The cap is applied to each of ``_SAMPLE_BUCKETS`` buckets of a taxon's records first, so
    no task sorts all records of a taxon.
    """
    records = normalize_records(latest_versions(raw), pathogens).join(
        pathogens.select("taxon_id"), "taxon_id", "left_semi"
    )
    bucket = F.pmod(F.xxhash64("record_id"), F.lit(_SAMPLE_BUCKETS))
    for group in (["taxon_id", bucket], ["taxon_id"]):
        order = Window.partitionBy(*group).orderBy(F.asc_nulls_last("genome_id"), F.asc("record_id"))
        records = records.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= cap)
    return records.select(*schemas.RECORD_COLUMNS)


def run_bootstrap(
    spark: SparkSession,
    raw: DataFrame,
    pathogens: DataFrame,
    table_root: str,
    metadata_root: str,
    cap: int = 5000,
) -> int:
    """First-run build: store a capped sample as the record table unless one exists.

    Also creates an empty typed metadata table when none exists, so the
    enriched view works.  Returns the stored table's row count.
    """
    table = VersionedTable(spark, table_root)
    if not table.exists():
        table.write(bootstrap_sample(raw, pathogens, cap))
    metadata = VersionedTable(spark, metadata_root)
    if not metadata.exists():
        metadata.write(empty_metadata(spark))
    return table.read().count()
