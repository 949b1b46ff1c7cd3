"""The data behind each dashboard panel, for one organism and year selection.

The selection is a :class:`~amrlake.operators.Selection`; every panel filters
with the same column condition, so Catalyst pushes the year range into the
Parquet scan of a stored record table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrlake.functions import format_count, percent_of, round_half_away
from amrlake.plans.enrichment import isolate_metadata_counts
from amrlake.operators import (
    DEFAULT_SELECTION,
    Selection,
    filter_panel,
    min_support,
    ordered_concat,
    pivot_matrix,
    top_k,
)


def organism_options(records: DataFrame) -> DataFrame:
    """Distinct organisms, ``Unknown`` included when present, ascending."""
    return records.select("organism").distinct().orderBy("organism")


def year_bounds(records: DataFrame, lo: int = 2000, hi: int = 2026) -> DataFrame:
    """Smallest and largest insertion year within ``lo``-``hi``; NULLs when none is."""
    return records.filter(F.col("year_inserted").between(F.lit(lo), F.lit(hi))).agg(
        F.min("year_inserted").alias("year_min"), F.max("year_inserted").alias("year_max")
    )


def headline_metrics(records: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """One row: selected records, isolates, antibiotics and years covered (zeros when empty)."""
    return selection.apply(records).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("genome_id").alias("isolates"),
        F.count_distinct("antibiotic").alias("antibiotics"),
        F.count_distinct("year_inserted").alias("years_covered"),
    )


def records_by_organism(records: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected records per organism, most first."""
    return (
        selection.apply(records)
        .groupBy("organism")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("organism"))
    )


def records_over_time(records: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected records per insertion year and organism, by year; empty years are not filled."""
    return (
        selection.apply(records)
        .groupBy("year_inserted", "organism")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("year_inserted", "organism")
    )


def median_mic_pairs(
    records: DataFrame,
    drug_panels: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    panel: str = "heatmap",
    min_n: int = 10,
) -> DataFrame:
    """Median MIC of the panel's pairs with at least ``min_n`` values in the selection."""
    picked = selection.apply(records).filter(F.col("measurement_value").isNotNull())
    agg = (
        filter_panel(picked, drug_panels, panel)
        .groupBy("organism", "antibiotic")
        .agg(
            round_half_away(F.median("measurement_value")).alias("median_mic"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return min_support(agg, "n", min_n)


def median_mic_matrix(pairs: DataFrame) -> DataFrame:
    """:func:`median_mic_pairs` as one row per organism and one column per surviving antibiotic."""
    return pivot_matrix(pairs, "organism", "antibiotic", "median_mic")


def top_antibiotics_for_organism(
    records: DataFrame,
    organism: str | None = None,
    years: tuple[int, int] = DEFAULT_SELECTION.years,
    k: int = 15,
) -> DataFrame:
    """The ``k`` most tested antibiotics of one organism within the years.

    Without an organism, the first organism option (the smallest name) is used;
    it is found by a global aggregate (exactly one row, so broadcasting it is
    safe) and applied as a semi-join, so nothing passes through the driver.
    """
    lo, hi = years
    in_years = records.filter(F.col("year_inserted").between(F.lit(lo), F.lit(hi)))
    if organism is None:
        first = records.agg(F.min("organism").alias("organism"))
        chosen = in_years.join(F.broadcast(first), "organism", "left_semi")
    else:
        chosen = in_years.filter(F.col("organism") == F.lit(organism))
    counts = chosen.groupBy("antibiotic").agg(F.count(F.lit(1)).alias("times_tested"))
    return top_k(counts, [F.desc("times_tested"), F.asc_nulls_last("antibiotic")], k)


def country_organism_counts(
    records: DataFrame, dimension: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Selected records per isolation country (exact text) and organism, most first.

    Records are counted per isolate before meeting the metadata, so the join
    carries one row per isolate and organism.
    """
    joined = isolate_metadata_counts(selection.apply(records), dimension, ("organism",))
    return (
        joined.filter(F.col("isolation_country").isNotNull())
        .groupBy("isolation_country", "organism")
        .agg(F.sum("n").cast("long").alias("records"))
        .orderBy(F.desc("records"), F.asc("isolation_country"), F.asc("organism"))
    )


def country_totals(counts: DataFrame) -> DataFrame:
    """Per country: total records and a hover text of each organism's count, highest first.

    A country's organisms are a bounded list (one per configured pathogen plus
    ``Unknown``), so collecting them per country is safe at any data size.
    """
    items = F.collect_list(
        F.struct(
            (-F.col("records")).alias("neg_records"),
            F.col("organism").alias("organism"),
            F.col("records").alias("records"),
        )
    )
    lines = ordered_concat(items, lambda x: F.concat(F.lit("<br>  "), format_count(x["organism"], x["records"])), "")
    return counts.groupBy("isolation_country").agg(
        F.sum("records").cast("long").alias("total_records"),
        F.concat(F.lit("<b>"), F.col("isolation_country"), F.lit("</b>"), lines).alias("hover"),
    )


def region_countries(regions: DataFrame, region: str) -> DataFrame:
    """The exact country spellings of one region."""
    return (
        regions.filter(F.col("region") == F.lit(region))
        .select(F.col("country").alias("isolation_country"))
        .distinct()
    )


def region_spotlight(
    records: DataFrame,
    dimension: DataFrame,
    regions: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    region: str = "Africa",
) -> DataFrame:
    """Per country of the region and organism: selected records and their median MIC.

    No MIC filter and no minimum count, so the median is NULL for a group
    without values.  Other spellings of a country fall outside the region.
    Records are counted per (isolate, organism, value) before the join; the
    exact median is then taken over those values weighted by their counts.
    """
    joined = isolate_metadata_counts(selection.apply(records), dimension, ("organism", "measurement_value"))
    picked = joined.join(region_countries(regions, region), "isolation_country", "left_semi")
    return (
        picked.groupBy("isolation_country", "organism")
        .agg(
            F.sum("n").cast("long").alias("records"),
            round_half_away(F.percentile("measurement_value", 0.5, F.col("n"))).alias("median_mic"),
        )
        .orderBy(F.desc("records"), F.asc("isolation_country"), F.asc("organism"))
    )


def region_share(
    records: DataFrame,
    dimension: DataFrame,
    regions: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    region: str = "Africa",
) -> DataFrame:
    """One row: the region's selected records, its countries, and their share of the selection.

    Computed in one pass over the selection: the denominator is every selected
    record, with or without a country, and the region rows are those the
    spotlight counts.  No row when the region has no selected records.
    """
    countries = region_countries(regions, region).withColumn("_in_region", F.lit(True))
    joined = isolate_metadata_counts(selection.apply(records), dimension)
    flagged = joined.join(countries, "isolation_country", "left")
    in_region = F.coalesce(F.col("_in_region"), F.lit(False))
    agg = flagged.agg(
        F.sum("n").alias("_total"),
        F.coalesce(F.sum(F.when(in_region, F.col("n"))), F.lit(0)).cast("long").alias("region_records"),
        F.count_distinct(F.when(in_region, F.col("isolation_country"))).alias("region_countries"),
    )
    return agg.filter(F.col("region_records") > 0).select(
        "region_records",
        "region_countries",
        percent_of("region_records", "_total").alias("pct_of_total"),
    )
