"""The record table: laboratory measurements, normalized from raw text.

``load_records`` is one narrow stage (filter + projection + a broadcast lookup of
the tiny pathogen list), so it scales with the scan and never shuffles the
records.  ``load_latest_records`` adds one shuffle on the record id to keep each
record's latest snapshot version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.operators import latest_by
from amrlake.sources.tables import Tables
from amrlake.functions import (
    flatten_ids,
    lenient_double,
    lenient_long,
    snapshot_date,
    year_prefix,
)

LAB_EVIDENCE = "Laboratory Method"
COMPUTATIONAL_EVIDENCE = "Computational Method"
UNKNOWN_ORGANISM = "Unknown"


def is_lab(evidence: Column | None = None) -> Column:
    """Evidence exactly ``Laboratory Method``; case, spaces and NULL all fail."""
    ev = F.col("evidence") if evidence is None else evidence
    return F.coalesce(ev == F.lit(LAB_EVIDENCE), F.lit(False))


def lab_only(raw: DataFrame) -> DataFrame:
    """Keep measured records; drop predictions and rows without evidence."""
    return raw.filter(F.col("evidence") == F.lit(LAB_EVIDENCE))


def label_organisms(df: DataFrame, pathogens: DataFrame, key: str = "taxon_id") -> DataFrame:
    """Add ``organism``: the configured pathogen name for the taxon, else ``Unknown``.

    The pathogen list is a handful of configuration rows.  Spark broadcasts it by its stored
    size, so the record side is not shuffled on the few taxon values.
    """
    names = (
        pathogens.select(F.col("taxon_id").alias("_label_taxon"), F.col("name").alias("_label_name"))
    )
    joined = df.join(names, df[key] == names["_label_taxon"], "left")
    return joined.withColumn(
        "organism", F.coalesce(F.col("_label_name"), F.lit(UNKNOWN_ORGANISM))
    ).drop("_label_taxon", "_label_name")


def normalize_records(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Laboratory rows of a raw table as typed records, in the record table's column order.

    Text fields are kept as sent.  ``taxon_id`` and ``measurement_value`` become
    numbers only when they are plain decimal or exponent text (else NULL, row
    kept); ``pmid`` lists are flattened to ``;``-joined text; ``year_inserted`` is
    the leading digits of ``date_inserted``; ``organism`` is never NULL.
    Signs and units are carried but not applied to the value.
    """
    typed = lab_only(raw).select(
        F.col("id").alias("record_id"),
        "genome_id",
        "genome_name",
        lenient_long("taxon_id").alias("taxon_id"),
        "antibiotic",
        "measurement",
        "measurement_sign",
        lenient_double("measurement_value").alias("measurement_value"),
        "measurement_unit",
        "laboratory_typing_method",
        "evidence",
        flatten_ids("pmid").alias("pmid"),
        "date_inserted",
        year_prefix("date_inserted").alias("year_inserted"),
    )
    return label_organisms(typed, pathogens).select(*schemas.RECORD_COLUMNS)


def latest_versions(raw: DataFrame) -> DataFrame:
    """One raw row per id: the one from the latest snapshot day, then the latest fetch.

    Rows tied on both are identical copies, so any of them stands for the id.
    A single shuffle on ``id``; ids are near-unique, so no group is large.
    """
    version = F.struct(snapshot_date("snapshot_file").alias("day"), F.col("fetched_at").alias("at"))
    versioned = raw.withColumn("_version", version)
    return latest_by(versioned, "id", F.col("_version"), raw.columns).select(*raw.columns)


def load_records(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Every laboratory row of the raw table, repeats and re-deliveries included."""
    return normalize_records(raw, pathogens)


def load_latest_records(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Like :func:`load_records`, but only each record's latest snapshot version.

    The version is chosen before the laboratory filter, so a record whose latest
    version is a prediction drops out and a corrected value replaces the old one.
    """
    return normalize_records(latest_versions(raw), pathogens)


def records_at(spark, root: str) -> DataFrame:
    """:func:`load_records` over the raw and pathogen tables of a data folder."""
    tables = Tables(spark, root)
    return load_records(tables.amr_raw, tables.pathogens)


def latest_records_at(spark, root: str) -> DataFrame:
    """:func:`load_latest_records` over the tables of a data folder."""
    tables = Tables(spark, root)
    return load_latest_records(tables.amr_raw, tables.pathogens)
