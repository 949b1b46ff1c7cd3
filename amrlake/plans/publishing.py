"""Tables that a refresh publishes: the checks of all its stages, and the dashboard's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amrlake.functions import percent_of
from amrlake.operators import DEFAULT_SELECTION, top_n_per_group, union_all
from amrlake.plans import panels, quality
from amrlake.plans.enrichment import isolate_metadata_counts

# Checks ------------------------------------------------------------------------------


def refresh_checks(raw: DataFrame, records: DataFrame, dimension: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Every number that the checks of a refresh report: ``check_name``, ``measure``, ``subject`` and ``value``.

    ``records`` and ``dimension`` are the stored tables that were built from ``raw``.  ``subject`` is the pathogen,
    file, column, organism or country a number is about, NULL for totals.
    """
    checks = {
        "ingest_summary": quality.ingest_summary(raw, pathogens),
        "file_yield": quality.file_yield(raw),
        "null_profile": quality.null_profile(records),
        "load_check": quality.load_check(records),
        "enrichment_plan": quality.enrichment_plan(records),
        "metadata_coverage": quality.metadata_coverage(dimension),
        "top_metadata_countries": quality.top_metadata_countries(dimension),
        "enrichment_coverage": quality.enrichment_coverage(records, dimension),
        "top_record_countries": quality.top_record_countries(records, dimension),
    }
    return union_all(*(_measures(name, check) for name, check in checks.items()))


def _measures(name: str, check: DataFrame) -> DataFrame:
    """A row for each row of ``check`` and each of its number columns."""
    texts = [f.name for f in check.schema if isinstance(f.dataType, T.StringType)]
    subject = F.col(texts[0]) if texts else F.lit(None).cast("string")
    return check.select(
        F.lit(name).alias("check_name"), subject.alias("subject"), _numbers([c for c in check.columns if c not in texts])
    ).select("check_name", "measure", "subject", "value")


def _numbers(columns: list[str]) -> Column:
    """One row for each column: its name as ``measure`` and its ``value``."""
    return F.inline(
        F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns))
    )


# Dashboard ------------------------------------------------------------------------------


def dashboard_pages(
    records: DataFrame, dimension: DataFrame, drug_panels: DataFrame, regions: DataFrame, region: str = "Africa"
) -> DataFrame:
    """All panels of all dashboard pages: all organisms together (``page`` NULL), and each organism alone.

    Returns ``page``, ``panel``, ``organism``, ``item`` (what the row is about), ``value`` and ``median_mic``.  Each panel is
    computed once for all pages: the rows of most panels belong to one organism and appear on its page
    too, and totals are taken per organism and overall at once.
    """
    country = F.col("isolation_country")
    by_organism = [
        _panel("records_by_organism", panels.records_by_organism(records), F.lit(None), "records"),
        _panel("records_over_time", panels.records_over_time(records), F.col("year_inserted"), "records"),
        _panel("median_mic_pairs", panels.median_mic_pairs(records, drug_panels), F.col("antibiotic"), "n"),
        _panel("country_organism_counts", panels.country_organism_counts(records, dimension), country, "records"),
        _panel("region_spotlight", panels.region_spotlight(records, dimension, regions, region=region), country, "records"),
    ]
    on_pages = union_all(*by_organism).withColumn("page", F.explode(F.array(F.lit(None), F.col("organism"))))
    top = _panel("top_antibiotics_for_organism", _top_antibiotics(records), F.col("antibiotic"), "times_tested")
    pages = union_all(
        on_pages,
        top.withColumn("page", F.col("organism")),
        _totals("headline_metrics", _headlines(records)),
        _totals("region_share", _region_shares(records, dimension, regions, region)),
    )
    return pages.select("page", "panel", "organism", "item", "value", "median_mic")


def _panel(name: str, rows: DataFrame, item: Column, value: str) -> DataFrame:
    median = F.col("median_mic") if "median_mic" in rows.columns else F.lit(None).cast("double")
    return rows.select(
        F.lit(name).alias("panel"),
        "organism",
        item.cast("string").alias("item"),
        F.col(value).cast("double").alias("value"),
        median.alias("median_mic"),
    )


def _totals(name: str, rows: DataFrame) -> DataFrame:
    """The number columns of ``rows``, which has one row for each ``page``."""
    nothing = F.lit(None)
    numbers = rows.select("page", _numbers([c for c in rows.columns if c != "page"]))
    return numbers.select(
        "page",
        F.lit(name).alias("panel"),
        nothing.cast("string").alias("organism"),
        F.col("measure").alias("item"),
        "value",
        nothing.cast("double").alias("median_mic"),
    )


def _top_antibiotics(records: DataFrame, k: int = 15) -> DataFrame:
    counts = DEFAULT_SELECTION.apply(records).groupBy("organism", "antibiotic").agg(F.count("*").alias("times_tested"))
    return top_n_per_group(counts, ["organism"], [F.desc("times_tested"), F.asc_nulls_last("antibiotic")], k)


def _headlines(records: DataFrame) -> DataFrame:
    """The headline numbers of each page; zeros for an organism without selected records."""
    tested = DEFAULT_SELECTION.apply(records).groupBy("organism", "genome_id", "antibiotic", "year_inserted").agg(
        F.count("*").alias("n")
    )
    numbers = tested.rollup("organism").agg(
        F.sum("n").alias("total"),
        F.count_distinct("genome_id").alias("isolates"),
        F.count_distinct("antibiotic").alias("antibiotics"),
        F.count_distinct("year_inserted").alias("years_covered"),
    )
    everything = records.sparkSession.range(1).select(F.lit(None).cast("string").alias("page"))
    pages = records.select(F.col("organism").alias("page")).distinct().unionByName(everything)
    return pages.join(numbers, F.col("page").eqNullSafe(F.col("organism")), "left").drop("organism").fillna(0)


def _region_shares(records: DataFrame, dimension: DataFrame, regions: DataFrame, region: str) -> DataFrame:
    """The region's records, countries and share on each page where it has records."""
    inside = panels.region_countries(regions, region).withColumn("_inside", F.lit(True))
    counts = isolate_metadata_counts(DEFAULT_SELECTION.apply(records), dimension, ("organism",))
    located = counts.join(inside, "isolation_country", "left")
    shares = located.rollup("organism").agg(
        F.sum("n").alias("_all"),
        F.sum(F.when(F.col("_inside"), F.col("n"))).alias("region_records"),
        F.count_distinct(F.when(F.col("_inside"), F.col("isolation_country"))).alias("region_countries"),
    )
    return shares.where("region_records > 0").select(
        F.col("organism").alias("page"),
        "region_records",
        "region_countries",
        percent_of("region_records", "_all").alias("pct_of_total"),
    )
