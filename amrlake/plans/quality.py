"""Data-quality summaries of the raw rows, the record table and the metadata.

These are the checks a refresh prints (download totals, file yields, NULL
profiles, coverage) plus the audits that explain them: unparsed values,
duplicate deliveries, late arrivals, metadata gaps and spelling variants.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.functions import (
    is_number_text,
    lenient_double,
    lenient_long,
    percent_of,
    snapshot_date,
    snapshot_prefix,
    snapshot_year,
    year_prefix,
)
from amrlake.operators import top_k
from amrlake.plans.enrichment import isolate_metadata_counts, record_keys
from amrlake.plans.records import LAB_EVIDENCE, is_lab, label_organisms


def ingest_summary(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Raw rows per configured pathogen (by snapshot file prefix), zeros included, plus ``Total``."""
    counts = raw.groupBy(snapshot_prefix("snapshot_file").alias("short_name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_pathogen = pathogens.join(counts, "short_name", "left").select(
        "name", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    rolled = per_pathogen.rollup("name").agg(
        F.sum("n").cast("long").alias("records"), F.grouping_id().alias("_g")
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("name")).alias("name"), "records"
    )


def file_yield(raw: DataFrame) -> DataFrame:
    """Per snapshot file: raw rows and laboratory rows; a NULL-file row holds the totals."""
    return raw.rollup("snapshot_file").agg(
        F.count(F.lit(1)).alias("raw_records"), F.count_if(is_lab()).alias("lab_records")
    )


def null_profile(records: DataFrame) -> DataFrame:
    """Per record column: NULL count and the table's row count (one scan, then unpivot)."""
    cols = list(schemas.RECORD_COLUMNS)
    one = records.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return one.unpivot(["total_rows"], cols, "column_name", "null_count").select(
        "column_name", "null_count", "total_rows"
    )


def metadata_null_profile(metadata: DataFrame) -> DataFrame:
    """Per metadata column: NULLs, texts that are empty after trimming, and the row count."""
    cols = list(schemas.METADATA_FIELDS) + ["fetched_at"]
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c == "fetched_at":
            aggs.append(F.lit(0).cast("long").alias(f"e_{c}"))
        else:
            aggs.append(F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"e_{c}"))
    one = metadata.agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("null_count"),
                F.col(f"e_{c}").alias("empty_count"),
            )
            for c in cols
        ]
    )
    return one.select(F.inline(items), "total_rows")


def load_check(stored: DataFrame) -> DataFrame:
    """Rows of the stored record table per organism, plus a NULL-organism total; most first."""
    return (
        stored.rollup("organism")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("organism"))
    )


def enrichment_plan(records: DataFrame, batch: int = 200) -> DataFrame:
    """Distinct isolates needing metadata and the number of ``batch``-sized requests."""
    return (
        record_keys(records)
        .agg(F.count(F.lit(1)).alias("unique_ids"))
        .select("unique_ids", F.ceil(F.col("unique_ids") / F.lit(batch)).cast("long").alias("batches"))
    )


def metadata_coverage(dimension: DataFrame) -> DataFrame:
    """Dimension rows, rows with a country (empty text counts) and distinct countries."""
    return dimension.agg(
        F.count(F.lit(1)).alias("metadata_rows"),
        F.count("isolation_country").alias("with_country"),
        F.count_distinct("isolation_country").alias("unique_countries"),
    )


def top_metadata_countries(dimension: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most isolates in the dimension."""
    counts = (
        dimension.filter(F.col("isolation_country").isNotNull())
        .groupBy("isolation_country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, [F.desc("n"), F.asc("isolation_country")], k)


def enrichment_coverage(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enriched rows, rows with a country, and their share (0 for an empty view).

    Counted per isolate before the join with the metadata.
    """
    joined = isolate_metadata_counts(records, dimension)
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("isolation_country").isNotNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("with_country"),
    ).select("total_rows", "with_country", percent_of("with_country", "total_rows").alias("pct_with_country"))


def top_record_countries(records: DataFrame, dimension: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` countries with most laboratory records (records, not isolates)."""
    counts = (
        isolate_metadata_counts(records, dimension)
        .filter(F.col("isolation_country").isNotNull())
        .groupBy("isolation_country")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return top_k(counts, [F.desc("n"), F.asc("isolation_country")], k)


def unparsed_value_texts(raw: DataFrame) -> DataFrame:
    """Laboratory MIC texts the numeric rule rejects: rows and distinct record ids per text."""
    bad = raw.filter(is_lab() & F.col("measurement_value").isNotNull() & ~is_number_text("measurement_value"))
    return bad.groupBy("measurement_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("records")
    )


def metadata_duplicate_keys(metadata: DataFrame) -> DataFrame:
    """Isolates with two or more metadata rows: rows, distinct versions, distinct countries."""
    version = F.struct(*[F.col(c) for c in schemas.METADATA_FIELDS])
    return (
        metadata.groupBy("genome_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("isolation_country").alias("countries"),
        )
        .filter(F.col("rows") >= 2)
    )


def records_without_metadata(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per organism: records (and their isolates) that no metadata row describes.

    Both sides are reduced before the left-anti join: records to counts per
    (isolate, organism), metadata to distinct keys.  A NULL or unmatched
    ``genome_id`` finds no key and is kept.
    """
    keys = metadata.select("genome_id").distinct()
    counts = records.groupBy("genome_id", "organism").agg(F.count(F.lit(1)).alias("n"))
    missing = counts.join(keys, "genome_id", "left_anti")
    return missing.groupBy("organism").agg(
        F.sum("n").cast("long").alias("records"), F.count_distinct("genome_id").alias("isolates")
    )


def metadata_without_records(metadata: DataFrame, records: DataFrame) -> DataFrame:
    """Metadata isolates with no laboratory record, with their metadata row counts."""
    per_key = metadata.groupBy("genome_id").agg(F.count(F.lit(1)).alias("metadata_rows"))
    return per_key.join(record_keys(records), "genome_id", "left_anti")


def evidence_breakdown(raw: DataFrame) -> DataFrame:
    """Raw rows per pathogen file prefix and evidence text, and whether the lab filter keeps them."""
    return (
        raw.groupBy(snapshot_prefix("snapshot_file").alias("short_name"), "evidence")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("kept", F.coalesce(F.col("evidence") == F.lit(LAB_EVIDENCE), F.lit(False)))
    )


def snapshot_lateness(raw: DataFrame) -> DataFrame:
    """Per snapshot file: laboratory rows, rows without a year, late (2+ years old) and future rows."""
    year = year_prefix("date_inserted")
    snap = snapshot_year("snapshot_file")
    return (
        raw.filter(is_lab())
        .groupBy("snapshot_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(year.isNull()).alias("no_year"),
            F.count_if(year <= snap - F.lit(2)).alias("late"),
            F.count_if(year > snap).alias("future"),
        )
    )


def snapshot_novelty(raw: DataFrame) -> DataFrame:
    """Per snapshot file: rows, distinct ids, ids new on that day and ids delivered earlier.

    The raw rows are shuffled once, on ``id``: the per-(id, file) counts and the
    id's first delivery day then come from the same partitioning without a
    second exchange.
    """
    per_file = (
        raw.repartition("id")
        .groupBy("id", "snapshot_file")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_day", snapshot_date("snapshot_file"))
        .withColumn("_first_day", F.min("_day").over(Window.partitionBy("id")))
    )
    return (
        per_file.groupBy("snapshot_file")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count_if(F.col("_day") == F.col("_first_day")).alias("new_ids"),
        )
        .withColumn("seen_ids", F.col("distinct_ids") - F.col("new_ids"))
    )


def duplicate_snapshot_records(raw: DataFrame) -> DataFrame:
    """Ids delivered in two or more snapshot files: files, rows, and whether the content changed."""
    content = F.struct(*[F.col(c) for c in schemas.RAW_FIELDS])
    return (
        raw.groupBy("id")
        .agg(
            F.count_distinct("snapshot_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            (F.min(content) < F.max(content)).alias("changed"),
        )
        .filter(F.col("files") >= 2)
    )


def validate_raw_records(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Laboratory-looking raw rows whose fields will not convert, one row per reason.

    Rows count as laboratory-looking when their evidence, trimmed and lower-cased,
    reads ``laboratory method``.  Reasons: ``evidence_variant``, ``bad_value``,
    ``bad_taxon``, ``unknown_taxon``, ``bad_date`` and ``no_genome``.
    """
    looks_lab = F.lower(F.trim(F.col("evidence"))) == F.lit("laboratory method")
    taxa = pathogens.select(F.col("taxon_id").alias("_known_taxon"))
    considered = raw.filter(looks_lab).withColumn("_taxon", lenient_long("taxon_id"))
    considered = considered.join(taxa, considered["_taxon"] == taxa["_known_taxon"], "left")

    def reason(name: str, cond, value):
        return F.when(cond, F.struct(F.lit(name).alias("reason"), value.cast("string").alias("value")))

    reasons = F.array(
        reason("evidence_variant", F.col("evidence") != F.lit(LAB_EVIDENCE), F.col("evidence")),
        reason(
            "bad_value",
            F.col("measurement_value").isNotNull() & ~is_number_text("measurement_value"),
            F.col("measurement_value"),
        ),
        reason("bad_taxon", F.col("taxon_id").isNotNull() & ~is_number_text("taxon_id"), F.col("taxon_id")),
        reason(
            "unknown_taxon",
            F.col("_taxon").isNotNull() & F.col("_known_taxon").isNull(),
            F.col("taxon_id"),
        ),
        reason(
            "bad_date",
            F.col("date_inserted").isNotNull() & year_prefix("date_inserted").isNull(),
            F.col("date_inserted"),
        ),
        reason("no_genome", F.col("genome_id").isNull(), F.lit(None)),
    )
    flagged = considered.select(
        "id", "snapshot_file", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("r")
    )
    return flagged.select("id", "snapshot_file", "r.reason", "r.value").dropDuplicates(
        ["id", "snapshot_file", "reason"]
    )


def _country_form(text: str) -> str:
    stripped = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(ch for ch in stripped if not unicodedata.combining(ch))


def country_forms(spellings: pd.Series) -> pd.Series:
    """Trimmed, lower-cased, accent-free form of each country text (canonical decomposition)."""
    return spellings.map(lambda s: None if s is None else _country_form(s))


def country_name_variants(metadata: DataFrame) -> DataFrame:
    """Country forms that have two or more raw spellings: spellings and rows.

    Rows are first reduced to one per distinct spelling, so the Python form
    function runs once per spelling, never per row.
    """
    spellings = (
        metadata.filter(F.col("isolation_country").isNotNull())
        .groupBy("isolation_country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.withColumn("form", F.pandas_udf(country_forms, "string")("isolation_country"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("rows"))
        .filter(F.col("spellings") >= 2)
    )


def snapshot_value_corrections(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """How far re-delivered laboratory MICs move between their first and latest snapshot.

    Per record id, the first and the latest version are chosen by snapshot day,
    then fetch time (one shuffle on ``id``).  Ids whose latest version is a
    laboratory row with a value, delivered in two or more snapshot files, are
    grouped by the latest version's organism and antibiotic: ``redelivered``
    ids, ``changed`` ids (first and latest value differ, or the first had no
    value), and the mean and largest absolute change in doubling dilutions
    (``|log2(latest / first)|``) over ids with positive values in both.
    """
    version = F.struct(snapshot_date("snapshot_file").alias("day"), F.col("fetched_at").alias("at"))
    row = F.struct(
        lenient_double("measurement_value").alias("value"),
        "evidence",
        "antibiotic",
        lenient_long("taxon_id").alias("taxon_id"),
    )
    per_id = (
        raw.groupBy("id")
        .agg(
            F.min_by(row, version).alias("first"),
            F.max_by(row, version).alias("latest"),
            F.count_distinct("snapshot_file").alias("files"),
        )
        .filter(
            (F.col("files") >= 2)
            & (F.col("latest.evidence") == F.lit(LAB_EVIDENCE))
            & F.col("latest.value").isNotNull()
        )
        .select(
            "id",
            F.col("latest.antibiotic").alias("antibiotic"),
            F.col("latest.taxon_id").alias("taxon_id"),
            F.col("first.value").alias("first_value"),
            F.col("latest.value").alias("latest_value"),
        )
    )
    labelled = label_organisms(per_id, pathogens)
    changed = F.col("first_value").isNull() | (F.col("first_value") != F.col("latest_value"))
    steps = F.when(
        (F.col("first_value") > 0) & (F.col("latest_value") > 0),
        F.abs(F.log2(F.col("latest_value") / F.col("first_value"))),
    )
    return labelled.groupBy("organism", "antibiotic").agg(
        F.count(F.lit(1)).alias("redelivered"),
        F.count_if(changed).alias("changed"),
        F.avg(steps).alias("mean_abs_dilutions"),
        F.max(steps).alias("max_abs_dilutions"),
    )
