"""Every query over a data folder.

Each function takes a SparkSession and the folder holding the source tables
(``amr_raw``, ``genome_metadata``, ``api_pages``, ``pathogens``, ``drug_panels``,
``regions``, one Parquet dataset each) and returns a DataFrame with the
query's documented columns.  Queries that store tables write them under a
fresh folder of the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
and return what they stored, read back.

Most functions also take ``stored``, the folder of a record table that a load has written
(see :func:`amrlake.plans.jobs.run_load`).  They then read that table instead of deriving the
records from the raw table again.  The dashboard panels take a ``selection`` of organisms and years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrlake.operators import DEFAULT_SELECTION, Selection
from amrlake.plans import (
    as_of,
    geography,
    incremental,
    isolates,
    jobs,
    metadata_answers,
    mic,
    panels,
    past_reports as past,
    publishing,
    quality,
    refresh,
    reports,
    resistance,
    surveillance,
    upserts,
    year_ranges,
)
from amrlake.plans.enrichment import latest_metadata, metadata_dimension
from amrlake.plans.history import record_history as history_of
from amrlake.plans.records import latest_records_at, records_at
from amrlake.session import run_folder
from amrlake.sources import pages as page_ops
from amrlake.sources.storage import VersionedTable, read_stored, replace_table
from amrlake.sources.tables import Tables


def _records(spark: SparkSession, root: str, stored: str | None) -> DataFrame:
    """The records of a stored table, or else derived from the raw table."""
    return read_stored(spark, stored) if stored else records_at(spark, root)


def dimension_at(spark: SparkSession, root: str) -> DataFrame:
    """The metadata dimension: latest metadata of the isolates that have records."""
    return metadata_dimension(records_at(spark, root), Tables(spark, root).genome_metadata)


def latest_metadata_at(spark: SparkSession, root: str) -> DataFrame:
    """Each isolate's latest metadata fetch (joining it gives the enriched view's metadata)."""
    return latest_metadata(Tables(spark, root).genome_metadata)


# Records -----------------------------------------------------------------------


def load_records(spark: SparkSession, root: str) -> DataFrame:
    """Normalize every laboratory raw row, store the record table, return it read back."""
    tables = Tables(spark, root)
    result = jobs.run_load(spark, tables.amr_raw, tables.pathogens, run_folder(spark, "records"))
    return result.records


def load_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`load_records` with only each record's latest snapshot version."""
    tables = Tables(spark, root)
    result = jobs.run_load(spark, tables.amr_raw, tables.pathogens, run_folder(spark, "records"), latest_only=True)
    return result.records


def load_check(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return jobs.run_load(spark, tables.amr_raw, tables.pathogens, run_folder(spark, "records")).load_check


def bootstrap_sample(spark: SparkSession, root: str) -> DataFrame:
    """First-run build into a fresh store; returns the stored sample."""
    tables = Tables(spark, root)
    folder = run_folder(spark, "bootstrap")
    jobs.run_bootstrap(spark, tables.amr_raw, tables.pathogens, f"{folder}/records", f"{folder}/metadata")
    return VersionedTable(spark, f"{folder}/records").read()


def upsert_records(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return upserts.upsert_records(spark, tables.amr_raw, tables.pathogens, run_folder(spark, "record-state"))


def upsert_genome_metadata(spark: SparkSession, root: str) -> DataFrame:
    return upserts.upsert_genome_metadata(spark, Tables(spark, root).genome_metadata, run_folder(spark, "metadata"))


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of each record with the days it was valid, and return the stored table."""
    return replace_table(spark, history_of(Tables(spark, root).amr_raw), run_folder(spark, "record-history"))


# Reports -----------------------------------------------------------------------


def organism_summary(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return reports.organism_summary(_records(spark, root, stored))


def top_antibiotics_per_organism(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return reports.top_antibiotics_per_organism(_records(spark, root, stored))


def top_pair_mic_summary(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return reports.top_pair_mic_summary(_records(spark, root, stored))


def yearly_coverage(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return reports.yearly_coverage(_records(spark, root, stored))


def typing_method_breakdown(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return reports.typing_method_breakdown(_records(spark, root, stored))


def key_pair_mic_summary(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return reports.key_pair_mic_summary(_records(spark, root, stored), Tables(spark, root).drug_panels)


def write_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load and store the records once, then export the six reports over the stored table."""
    tables = Tables(spark, root)
    folder = run_folder(spark, "reports")
    stored = jobs.run_load(spark, tables.amr_raw, tables.pathogens, f"{folder}/records").records
    return jobs.write_reports(spark, stored, tables.drug_panels, f"{folder}/tsv")


# Dashboard panels ----------------------------------------------------------------


def organism_options(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return panels.organism_options(_records(spark, root, stored))


def year_bounds(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return panels.year_bounds(_records(spark, root, stored))


def headline_metrics(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.headline_metrics(_records(spark, root, stored), selection=selection)


def records_by_organism(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.records_by_organism(_records(spark, root, stored), selection=selection)


def records_over_time(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.records_over_time(_records(spark, root, stored), selection=selection)


def median_mic_pairs(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.median_mic_pairs(_records(spark, root, stored), Tables(spark, root).drug_panels, selection=selection)


def median_mic_matrix(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.median_mic_matrix(median_mic_pairs(spark, root, stored, selection))


def top_antibiotics_for_organism(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """The most tested antibiotics of the selection's first organism, or of the first one there is."""
    organism = selection.organisms[0] if selection.organisms else None
    return panels.top_antibiotics_for_organism(_records(spark, root, stored), organism, selection.years)


def country_organism_counts(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.country_organism_counts(_records(spark, root, stored), latest_metadata_at(spark, root), selection)


def country_totals(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return panels.country_totals(country_organism_counts(spark, root, stored, selection))


def region_spotlight(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    records, regions = _records(spark, root, stored), Tables(spark, root).regions
    return panels.region_spotlight(records, latest_metadata_at(spark, root), regions, selection)


def region_share(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    records, regions = _records(spark, root, stored), Tables(spark, root).regions
    return panels.region_share(records, latest_metadata_at(spark, root), regions, selection)


# Enrichment ------------------------------------------------------------------------


def fetch_genome_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the dimension from the recorded fetches; returns it read back."""
    tables = Tables(spark, root)
    result = jobs.build_metadata(
        spark, records_at(spark, root), run_folder(spark, "metadata"), fetched=tables.genome_metadata
    )
    return result.dimension


def enrich_records(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The enriched view over the stored metadata dimension."""
    dimension = replace_table(spark, latest_metadata_at(spark, root), run_folder(spark, "metadata"))
    return jobs.define_enriched_view(_records(spark, root, stored), dimension).view


def enriched_view_without_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The enriched view as served right after a first-run build, before any metadata exists."""
    folder = run_folder(spark, "first-run")
    view = "amr_enriched_" + folder.rsplit("-", 1)[-1]
    return jobs.ensure_enriched_view(spark, records_at(spark, root), f"{folder}/metadata", name=view)


def enrichment_plan(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return quality.enrichment_plan(_records(spark, root, stored))


def metadata_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.metadata_coverage(dimension_at(spark, root))


def top_metadata_countries(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_metadata_countries(dimension_at(spark, root))


def enrichment_coverage(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return quality.enrichment_coverage(_records(spark, root, stored), latest_metadata_at(spark, root))


def top_record_countries(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return quality.top_record_countries(_records(spark, root, stored), latest_metadata_at(spark, root))


# Data quality ------------------------------------------------------------------------


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return quality.ingest_summary(tables.amr_raw, tables.pathogens)


def file_yield(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_yield(Tables(spark, root).amr_raw)


def null_profile(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return quality.null_profile(_records(spark, root, stored))


def metadata_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.metadata_null_profile(Tables(spark, root).genome_metadata)


def unparsed_value_texts(spark: SparkSession, root: str) -> DataFrame:
    return quality.unparsed_value_texts(Tables(spark, root).amr_raw)


def metadata_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.metadata_duplicate_keys(Tables(spark, root).genome_metadata)


def records_without_metadata(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return quality.records_without_metadata(_records(spark, root, stored), Tables(spark, root).genome_metadata)


def metadata_without_records(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return quality.metadata_without_records(Tables(spark, root).genome_metadata, _records(spark, root, stored))


def evidence_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return quality.evidence_breakdown(Tables(spark, root).amr_raw)


def snapshot_lateness(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_lateness(Tables(spark, root).amr_raw)


def snapshot_novelty(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_novelty(Tables(spark, root).amr_raw)


def duplicate_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_snapshot_records(Tables(spark, root).amr_raw)


def validate_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Flag unconvertible laboratory-looking rows and store them in a quarantine table."""
    tables = Tables(spark, root)
    flagged = quality.validate_raw_records(tables.amr_raw, tables.pathogens)
    return spark.read.parquet(VersionedTable(spark, run_folder(spark, "quarantine")).write(flagged))


def snapshot_value_corrections(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return quality.snapshot_value_corrections(tables.amr_raw, tables.pathogens)


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.country_name_variants(Tables(spark, root).genome_metadata)


# MIC statistics ----------------------------------------------------------------------


def mic_distribution(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.mic_distribution(_records(spark, root, stored))


def mic50_mic90(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.mic50_mic90(_records(spark, root, stored))


def yearly_median_mic(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.yearly_median_mic(_records(spark, root, stored))


def method_mic_comparison(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.method_mic_comparison(_records(spark, root, stored))


def measurement_qualifiers(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.measurement_qualifiers(_records(spark, root, stored))


def isolate_mic_profile(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.isolate_mic_profile(_records(spark, root, stored))


def isolate_panel_completeness(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.isolate_panel_completeness(_records(spark, root, stored), Tables(spark, root).drug_panels)


def computational_vs_lab_agreement(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return mic.computational_vs_lab_agreement(tables.amr_raw, tables.pathogens)


def approx_mic_quantiles(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return mic.approx_mic_quantiles(_records(spark, root, stored))


# Surveillance --------------------------------------------------------------------------


def mic_trend(
    spark: SparkSession, root: str, stored: str | None = None, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Yearly rise or fall of MICs over each record's latest version."""
    records = read_stored(spark, stored) if stored else latest_records_at(spark, root)
    return surveillance.mic_trend(records, selection)


def past_reports(spark: SparkSession, root: str) -> DataFrame:
    """The six batch reports as they stood on each snapshot day."""
    tables = Tables(spark, root)
    return past.past_reports(tables.amr_raw, tables.pathogens, tables.drug_panels)


def any_window_summary(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Records, isolates and median MIC of every range of years, answered from stored yearly summaries."""
    summaries = year_ranges.store_year_summaries(spark, _records(spark, root, stored), run_folder(spark, "year-summaries"))
    return year_ranges.summarize_ranges(summaries)


def mic_shift_years(spark: SparkSession, root: str) -> DataFrame:
    """Jumps of MICs to another level over each record's latest version."""
    return resistance.mic_shift_years(latest_records_at(spark, root))


def censored_mic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Typical MICs, signs considered, over each record's latest version."""
    return resistance.censored_mic_summary(latest_records_at(spark, root))


def multidrug_patterns(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return resistance.multidrug_patterns(_records(spark, root, stored))


def metadata_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery of a record with the metadata known at the time."""
    tables = Tables(spark, root)
    return as_of.metadata_as_of(tables.amr_raw, tables.pathogens, tables.genome_metadata)


def region_mic_comparison(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    records, regions = _records(spark, root, stored), Tables(spark, root).regions
    return surveillance.region_mic_comparison(records, latest_metadata_at(spark, root), regions)


def possible_outbreaks(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return surveillance.possible_outbreaks(_records(spark, root, stored), latest_metadata_at(spark, root))


# Isolates ------------------------------------------------------------------------------


def records_per_isolate(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.records_per_isolate(_records(spark, root, stored))


def isolates_per_pair(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.isolates_per_pair(_records(spark, root, stored))


def approx_distinct_isolates(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.approx_distinct_isolates(_records(spark, root, stored))


def approx_top_antibiotics(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.approx_top_antibiotics(_records(spark, root, stored))


def drug_cooccurrence(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.drug_cooccurrence(_records(spark, root, stored))


def new_isolates_per_year(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.new_isolates_per_year(_records(spark, root, stored))


def publication_counts(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.publication_counts(_records(spark, root, stored))


def coverage_rollup(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return isolates.coverage_rollup(_records(spark, root, stored))


# Geography -------------------------------------------------------------------------------


def country_year_counts(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return geography.country_year_counts(_records(spark, root, stored), latest_metadata_at(spark, root))


def host_group_breakdown(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return geography.host_group_breakdown(_records(spark, root, stored), latest_metadata_at(spark, root))


def collection_to_insert_lag(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return geography.collection_to_insert_lag(_records(spark, root, stored), latest_metadata_at(spark, root))


def country_canonical_counts(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return geography.country_canonical_counts(_records(spark, root, stored), latest_metadata_at(spark, root))


def panel_gap_report(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return geography.panel_gap_report(
        _records(spark, root, stored), latest_metadata_at(spark, root), Tables(spark, root).drug_panels
    )


def antibiotic_coverage_by_country(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    return geography.antibiotic_coverage_by_country(_records(spark, root, stored), latest_metadata_at(spark, root))


# Recorded downloads --------------------------------------------------------------------------


def paged_scan(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return page_ops.paged_scan(tables.api_pages, tables.pathogens)


def unwrap_pages(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.unwrap_pages(Tables(spark, root).api_pages)


def crawl_page_audit(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.crawl_page_audit(Tables(spark, root).api_pages)


def ingest_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Replay the recorded downloads into dated snapshots; one summary row per crawl."""
    tables = Tables(spark, root)
    folder = run_folder(spark, "ingest")
    result = jobs.run_ingest(spark, tables.api_pages, tables.pathogens, f"{folder}/snapshots", f"{folder}/work")
    return result.crawls


def replay_metadata_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Merge the recorded metadata answers into a stored table; requests without a good answer are stored beside it."""
    responses, folder = Tables(spark, root).metadata_responses, run_folder(spark, "metadata-answers")
    still_open = metadata_answers.merge_open_requests(spark, responses, f"{folder}/requests")
    replace_table(spark, still_open, f"{folder}/open-requests")
    return metadata_answers.merge_answers(spark, responses, f"{folder}/metadata")


# Published tables ------------------------------------------------------------------------------


def refresh_checks(spark: SparkSession, root: str) -> DataFrame:
    """Load, build the metadata, and store the checks of every stage over what was stored."""
    tables, folder = Tables(spark, root), run_folder(spark, "checks")
    raw, pathogens = tables.amr_raw, tables.pathogens
    records = jobs.run_load(spark, raw, pathogens, f"{folder}/records").records
    metadata = jobs.build_metadata(spark, records, f"{folder}/metadata", fetched=tables.genome_metadata)
    checks = publishing.refresh_checks(raw, records, metadata.dimension, pathogens)
    return replace_table(spark, checks, f"{folder}/checks")


def publish_dashboard(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Store all panels of all dashboard pages, computed from the stored records and metadata."""
    tables, folder = Tables(spark, root), run_folder(spark, "dashboard")
    if stored:
        records = read_stored(spark, stored)
    else:
        records = jobs.run_load(spark, tables.amr_raw, tables.pathogens, f"{folder}/records").records
    metadata = jobs.build_metadata(spark, records, f"{folder}/metadata", fetched=tables.genome_metadata)
    pages = publishing.dashboard_pages(records, metadata.dimension, tables.drug_panels, tables.regions)
    return replace_table(spark, pages, f"{folder}/pages")


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the enriched table snapshot by snapshot, each step reading only what arrived since the last one."""
    tables = Tables(spark, root)
    return incremental.refresh_pending(
        spark, tables.amr_raw, tables.genome_metadata, tables.pathogens, run_folder(spark, "enriched-state")
    )


# The scheduled refresh ------------------------------------------------------------------------


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Download replay, load, metadata build, enrichment and the six reports, in order.

    Returns one row per stored output with its row count and folder.  The checks that each stage
    reports (download totals, file yields, empty fields, country coverage) are outputs too, named
    ``check_...``.
    """
    return refresh.replay_refresh(spark, Tables(spark, root), run_folder(spark, "refresh"))
