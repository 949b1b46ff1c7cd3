"""Explicit schemas for every stored and exchanged table.

Raw fields are always read as text: the source mixes numbers, quoted numbers,
lists and scalars in one field, and a typed JSON read would silently null the
values it cannot coerce.  Conversion happens later, in column expressions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen fields of a raw record, in source order.
RAW_FIELDS = (
    "id",
    "genome_id",
    "genome_name",
    "taxon_id",
    "antibiotic",
    "measurement",
    "measurement_sign",
    "measurement_value",
    "measurement_unit",
    "laboratory_typing_method",
    "evidence",
    "pmid",
    "date_inserted",
)

RAW_RECORD = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])

AMR_RAW = T.StructType(
    list(RAW_RECORD.fields)
    + [
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The nine isolate metadata fields, as fetched.
METADATA_FIELDS = (
    "genome_id",
    "isolation_country",
    "host_name",
    "host_group",
    "host_common_name",
    "collection_date",
    "genome_quality",
    "genome_status",
    "sequencing_status",
)

METADATA = T.StructType([T.StructField(name, T.StringType()) for name in METADATA_FIELDS])

GENOME_METADATA = T.StructType(
    list(METADATA.fields) + [T.StructField("fetched_at", T.TimestampType())]
)

API_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("taxon_id", T.LongType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("next_cursor", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

METADATA_RESPONSES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("genome_ids", T.ArrayType(T.StringType())),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PATHOGENS = T.StructType(
    [
        T.StructField("taxon_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]
)

DRUG_PANELS = T.StructType(
    [
        T.StructField("panel", T.StringType()),
        T.StructField("organism", T.StringType()),
        T.StructField("antibiotic", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# The normalized record table every report reads.
RECORDS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("genome_id", T.StringType()),
        T.StructField("genome_name", T.StringType()),
        T.StructField("taxon_id", T.LongType()),
        T.StructField("antibiotic", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("measurement_sign", T.StringType()),
        T.StructField("measurement_value", T.DoubleType()),
        T.StructField("measurement_unit", T.StringType()),
        T.StructField("laboratory_typing_method", T.StringType()),
        T.StructField("evidence", T.StringType()),
        T.StructField("pmid", T.StringType()),
        T.StructField("date_inserted", T.StringType()),
        T.StructField("organism", T.StringType(), nullable=False),
        T.StructField("year_inserted", T.IntegerType()),
    ]
)

RECORD_COLUMNS = tuple(f.name for f in RECORDS.fields)

# Record columns carried into the enriched view, then the metadata columns.
ENRICHED_RECORD_COLUMNS = (
    "record_id",
    "genome_id",
    "organism",
    "antibiotic",
    "measurement",
    "measurement_sign",
    "measurement_value",
    "measurement_unit",
    "laboratory_typing_method",
    "year_inserted",
)
ENRICHED_METADATA_COLUMNS = (
    "isolation_country",
    "host_name",
    "host_group",
    "collection_date",
    "genome_quality",
)
ENRICHED_COLUMNS = ENRICHED_RECORD_COLUMNS + ENRICHED_METADATA_COLUMNS

# Source tables by name.
TABLES = {
    "amr_raw": AMR_RAW,
    "genome_metadata": GENOME_METADATA,
    "api_pages": API_PAGES,
    "metadata_responses": METADATA_RESPONSES,
    "pathogens": PATHOGENS,
    "drug_panels": DRUG_PANELS,
    "regions": REGIONS,
}
