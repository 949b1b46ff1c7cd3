"""Breakdowns of the enriched records by country, host and collection date.

Each breakdown counts records per isolate (and its grouping keys) before
meeting the metadata dimension, with map-side partial aggregation; the join
then moves one row per isolate and key instead of one per record, and a
reference isolate holding a large share of all records is no hot key there.
Filters on metadata columns reject NULL, so Catalyst makes the left join an
inner join and pushes the filter to the metadata side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrlake.functions import date_year
from amrlake.plans.enrichment import isolate_metadata_counts
from amrlake.plans.quality import country_forms


def _records(col: str = "n") -> F.Column:
    return F.sum(col).cast("long").alias("records")


def country_year_counts(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Records and distinct isolates per isolation country and insertion year."""
    joined = isolate_metadata_counts(records.filter(F.col("year_inserted").isNotNull()), dimension, ("year_inserted",))
    return (
        joined.filter(F.col("isolation_country").isNotNull())
        .groupBy("isolation_country", "year_inserted")
        .agg(_records(), F.count_distinct("genome_id").alias("isolates"))
    )


def host_group_breakdown(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Records and isolates per host group (NULL, including no metadata, is a group) and organism."""
    joined = isolate_metadata_counts(records, dimension, ("organism",), ("host_group",))
    return joined.groupBy("host_group", "organism").agg(_records(), F.count_distinct("genome_id").alias("isolates"))


def collection_to_insert_lag(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Records per organism and years from collection to insertion (may be negative).

    Only collection dates starting with a four-digit year count; ``05/17/2019``
    and empty dates are left out.
    """
    joined = isolate_metadata_counts(
        records.filter(F.col("year_inserted").isNotNull()),
        dimension,
        ("organism", "year_inserted"),
        ("collection_date",),
    )
    collected = date_year("collection_date")
    return (
        joined.filter(collected.isNotNull())
        .groupBy("organism", (F.col("year_inserted") - collected).cast("int").alias("lag_years"))
        .agg(_records())
    )


def antibiotic_coverage_by_country(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per isolation country: records and the distinct antibiotics, organisms and isolates covered."""
    joined = isolate_metadata_counts(records, dimension, ("organism", "antibiotic"))
    return (
        joined.filter(F.col("isolation_country").isNotNull())
        .groupBy("isolation_country")
        .agg(
            _records(),
            F.count_distinct("antibiotic").alias("antibiotics"),
            F.count_distinct("organism").alias("organisms"),
            F.count_distinct("genome_id").alias("isolates"),
        )
    )


def country_canonical_counts(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Records and isolates per country after merging spellings that differ by case, spaces or accents.

    The Python form function runs once per distinct spelling (a few hundred
    texts), and its small result is joined back.  Different names for one
    country stay apart.
    """
    pairs = isolate_metadata_counts(records, dimension).filter(F.col("isolation_country").isNotNull())
    forms = pairs.select("isolation_country").distinct().withColumn(
        "form", F.pandas_udf(country_forms, "string")("isolation_country")
    )
    return (
        pairs.join(forms, "isolation_country")
        .groupBy("form")
        .agg(
            F.count_distinct("isolation_country").alias("spellings"),
            _records(),
            F.count_distinct("genome_id").alias("isolates"),
        )
    )


def panel_gap_report(records: DataFrame, dimension: DataFrame, drug_panels: DataFrame, panel: str = "report") -> DataFrame:
    """Where surveillance misses key drugs: per organism and panel antibiotic, the countries with
    laboratory records for the organism but no numeric MIC for that antibiotic.

    Both sides are counted per isolate before meeting the metadata.  The
    candidate rows are the organism's countries times its panel drugs, a
    bounded product (countries x a handful of drugs); the measured
    (organism, antibiotic, country) triples are removed with a left-anti join.
    ``organism_records`` is the organism's record count in that country.
    """
    pairs = drug_panels.filter(F.col("panel") == F.lit(panel)).select("organism", "antibiotic").distinct()
    countries = (
        isolate_metadata_counts(records, dimension, ("organism",))
        .filter(F.col("isolation_country").isNotNull())
        .groupBy("organism", "isolation_country")
        .agg(_records("n").alias("organism_records"))
    )
    measured = (
        isolate_metadata_counts(
            records.filter(F.col("measurement_value").isNotNull()).join(pairs, ["organism", "antibiotic"], "left_semi"),
            dimension,
            ("organism", "antibiotic"),
        )
        .filter(F.col("isolation_country").isNotNull())
        .select("organism", "antibiotic", "isolation_country")
        .distinct()
    )
    candidates = countries.join(pairs, "organism")
    return candidates.join(measured, ["organism", "antibiotic", "isolation_country"], "left_anti").select(
        "organism", "antibiotic", "isolation_country", "organism_records"
    )
