"""Records with the metadata that was known when they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake.plans.records import lab_only, normalize_records
from amrlake.sources.storage import store

RECORD_FIELDS = (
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
METADATA_FIELDS = ("isolation_country", "host_name", "host_group", "collection_date", "genome_quality")


def metadata_periods(metadata: DataFrame) -> DataFrame:
    """Each fetch of an isolate's metadata with ``known_from`` and ``known_until``, the next fetch (NULL for the last)."""
    fetches = metadata.select("genome_id", F.col("fetched_at").alias("known_from"), *METADATA_FIELDS)
    fetches = fetches.where("genome_id is not null").dropDuplicates(["genome_id", "known_from"])
    onward = Window.partitionBy("genome_id").orderBy("known_from")
    return fetches.withColumn("known_until", F.lead("known_from").over(onward))


def delivered_records(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Every delivery of a laboratory record, once per snapshot file, with the time it came."""
    return normalize_deliveries(lab_only(raw).dropDuplicates(["id", "snapshot_file"]), pathogens)


def normalize_deliveries(deliveries: DataFrame, pathogens: DataFrame) -> DataFrame:
    """The laboratory rows among raw rows that hold no delivery twice, with the time each came."""
    # Both travel inside the id, which normalizing passes on as it is.
    delivery = F.struct("id", "snapshot_file", F.col("fetched_at").alias("delivered_at"))
    return normalize_records(deliveries.withColumn("id", delivery), pathogens).select(
        F.col("record_id.id").alias("record_id"), "record_id.snapshot_file", "record_id.delivered_at", *RECORD_FIELDS
    )


def metadata_as_of(raw: DataFrame, pathogens: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each delivery of a laboratory record with its isolate's latest metadata fetched by then.

    Later fetches never change a row.  Without an earlier fetch, or without a ``genome_id``, the
    metadata is NULL.

    Fetches become periods first, so the join compares a record only with the few periods of its
    isolate.  They are stored, which lets Spark split an isolate with very many records over
    several tasks.
    """
    records = delivered_records(raw, pathogens)
    periods = store(metadata_periods(metadata), "metadata-periods").withColumnRenamed("genome_id", "isolate")
    known = (
        (F.col("genome_id") == F.col("isolate"))
        & (F.col("known_from") <= F.col("delivered_at"))
        & (F.col("known_until").isNull() | (F.col("known_until") > F.col("delivered_at")))
    )
    return records.join(periods, known, "left").select(
        "record_id",
        "snapshot_file",
        "delivered_at",
        F.col("known_from").alias("metadata_fetched_at"),
        *RECORD_FIELDS,
        *METADATA_FIELDS,
    )
