"""The isolate metadata dimension and the enriched record view.

Metadata is fetched per isolate and may be fetched again later; the dimension
keeps each isolate's latest fetch, so the left join never multiplies records.
The join is planned by Spark: a broadcast hash join while the dimension's
size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise a sort-merge
join.  Store the dimension before joining it: only then do both sides get an
exchange of their own, and AQE can split the partition of a reference strain
that carries a large share of all records (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.operators import latest_by


def record_keys(records: DataFrame) -> DataFrame:
    """Distinct non-NULL isolate ids of the records, compared as exact text.

    The distinct is a hash aggregate with a map-side partial step, so a
    reference isolate with millions of records leaves each task as one row.
    """
    return records.select("genome_id").filter(F.col("genome_id").isNotNull()).distinct()


def latest_metadata(metadata: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """One row per isolate: the fields of its latest fetch (ties are identical copies)."""
    cols = list(schemas.METADATA_FIELDS) + (["fetched_at"] if with_fetched_at else [])
    if "fetched_at" in metadata.columns:
        return latest_by(metadata, "genome_id", F.col("fetched_at"), cols)
    return metadata.select(*schemas.METADATA_FIELDS).dropDuplicates(["genome_id"])


def metadata_dimension(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Latest metadata for exactly the isolates that have records; others are left out."""
    return latest_metadata(metadata).join(record_keys(records), "genome_id", "left_semi").select(
        *schemas.METADATA_FIELDS
    )


def enrich(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of records to the metadata dimension on ``genome_id`` (exact text).

    Records without metadata, or with a NULL ``genome_id``, keep NULL metadata.
    The dimension must hold one row per isolate (see :func:`latest_metadata`).
    """
    dim = dimension.select("genome_id", *schemas.ENRICHED_METADATA_COLUMNS)
    return records.select(*schemas.ENRICHED_RECORD_COLUMNS).join(dim, "genome_id", "left").select(
        *schemas.ENRICHED_COLUMNS
    )


def isolate_metadata_counts(
    records: DataFrame,
    dimension: DataFrame,
    keys: tuple[str, ...] = (),
    metadata: tuple[str, ...] = ("isolation_country",),
) -> DataFrame:
    """Records counted per (isolate, ``keys``) and joined to the isolate's metadata columns.

    This is the enriched view pre-aggregated below the join: the aggregation
    runs map-side first, so a reference isolate with a large share of all
    records reaches the join as one row per key combination, and the join
    moves one row per isolate and key instead of one per record.  Summing
    ``n`` over the result gives the same counts as grouping the enriched view;
    isolates without metadata (or a NULL id) keep NULL metadata columns.
    """
    counts = records.groupBy("genome_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(dimension.select("genome_id", *metadata), "genome_id", "left")


def empty_metadata(spark: SparkSession) -> DataFrame:
    """A typed, empty metadata table of the nine text columns."""
    return spark.createDataFrame([], schemas.METADATA)
