"""Structured Streaming jobs over raw snapshot rows as they land.

Raw rows arrive as Parquet files in a landing folder, in fetch-time order.
Every job keeps its progress (and any keyed state) in a checkpoint folder, so
a stop and restart resumes after the last committed micro-batch:

* :func:`stream_load_records` appends normalized laboratory rows through the
  exactly-once file sink.
* :func:`stream_organism_counts`, :func:`stream_snapshot_day_counts` and
  :func:`stream_dedup_records` keep keyed state in Spark's own streaming
  aggregations (state store partitions spread over the cluster, partial
  aggregation inside each micro-batch, no Python per key) and write each
  micro-batch's updated keys under ``<log>/batch_id=<n>``.  A retried batch
  rewrites the same folder with the same rows, so replays never double count.

A key seen for the first time is recognized without extra state: every input
row is stamped with its micro-batch's timestamp before aggregating, and a
key's smallest stamp equals the current batch's timestamp only in the batch
that first saw it (the timestamp of a replayed batch is restored from the
offset log).

Nothing is dropped for lateness: there is no watermark, and rows whose insert
dates are years old are loaded like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amrlake import schemas
from amrlake.functions import lenient_double, lenient_long, utc_date
from amrlake.plans.records import is_lab, label_organisms, normalize_records
from amrlake.sources.storage import path_exists, store


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows landing under ``source`` (a folder or glob of Parquet files), oldest files first."""
    reader = spark.readStream.schema(schemas.AMR_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(writer, checkpoint: str) -> None:
    """Process what has landed since the last run of the query that keeps its progress in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_load_records(
    spark: SparkSession,
    source: str,
    pathogens: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every landed laboratory row, normalized, to the record table.

    The Parquet file sink commits each micro-batch in its own log, so a batch
    replayed after a failure is written once; readers of ``table_path`` see
    committed batches only.  Repeated input rows stay repeated.
    """
    records = normalize_records(raw_stream(spark, source, max_files_per_trigger), pathogens)
    run_available(records.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)
    return spark.read.schema(schemas.RECORDS).parquet(table_path)


def _log_writer(path: str, prepare=None):
    """foreachBatch sink: the batch's rows under ``<path>/batch_id=<n>``, replaced on a retry."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return spark.read.parquet(path)


def _latest_per_key(log: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    row = F.struct(*[F.col(c) for c in cols])
    return log.groupBy(*keys).agg(F.max_by(row, "batch_id").alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in cols]
    )


def _stamped(df: DataFrame) -> DataFrame:
    return df.withColumn("_seen_at", F.current_timestamp())


def _first_seen_now() -> F.Column:
    """Whether a key's rows all came in this batch: a later batch has another stamp, earlier or later."""
    return F.col("_first_seen") == F.col("_last_seen")


# Running counts per organism ------------------------------------------------

ORGANISM_RECORDS = T.StructType(
    [T.StructField("organism", T.StringType()), T.StructField("records", T.LongType())]
)
NEW_ISOLATES = T.StructType(
    [T.StructField("organism", T.StringType()), T.StructField("new_isolates", T.LongType())]
)


def stream_organism_counts(
    spark: SparkSession,
    source: str,
    pathogens: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running laboratory records and distinct isolates per organism.

    Two streaming aggregations over the same landing folder, each with its own
    checkpoint: records per organism (state: one count per organism) and the
    (organism, isolate) keys seen so far, whose first sightings are written
    per batch as new-isolate counts.
    """
    lab = normalize_records(raw_stream(spark, source, max_files_per_trigger), pathogens)
    records = lab.groupBy("organism").agg(F.count(F.lit(1)).alias("records"))
    run_available(
        records.writeStream.outputMode("update").foreachBatch(_log_writer(f"{out_root}/records")),
        f"{checkpoint}/records",
    )
    isolates = (
        _stamped(lab.filter(F.col("genome_id").isNotNull()))
        .groupBy("organism", "genome_id")
        .agg(F.min("_seen_at").alias("_first_seen"), F.max("_seen_at").alias("_last_seen"))
        .withColumn("_new", _first_seen_now())
    )

    def new_per_organism(batch: DataFrame) -> DataFrame:
        return batch.filter("_new").groupBy("organism").agg(F.count(F.lit(1)).alias("new_isolates"))

    run_available(
        isolates.writeStream.outputMode("update").foreachBatch(
            _log_writer(f"{out_root}/isolates", new_per_organism)
        ),
        f"{checkpoint}/isolates",
    )
    return organism_counts_result(spark, out_root)


def organism_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The running totals after the last committed batches."""
    records = _latest_per_key(_read_log(spark, f"{out_root}/records", ORGANISM_RECORDS), ["organism"], ["records"])
    isolates = (
        _read_log(spark, f"{out_root}/isolates", NEW_ISOLATES)
        .groupBy("organism")
        .agg(F.sum("new_isolates").cast("long").alias("isolates"))
    )
    return records.join(isolates, "organism", "left").select(
        "organism", "records", F.coalesce(F.col("isolates"), F.lit(0)).cast("long").alias("isolates")
    )


# Records and new ids per fetch day ---------------------------------------------

DAY_RECORDS = T.StructType(
    [
        T.StructField("fetch_day", T.DateType()),
        T.StructField("organism", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)
ID_FIRST_DAY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField(
            "lab_pairs",
            T.ArrayType(
                T.StructType(
                    [T.StructField("fetch_day", T.DateType()), T.StructField("organism", T.StringType())]
                )
            ),
        ),
    ]
)


def stream_snapshot_day_counts(
    spark: SparkSession,
    source: str,
    pathogens: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Laboratory records per fetch day and organism, with the ids first delivered that day.

    Records come from a streaming count per (day, organism).  New ids come
    from a streaming aggregation per record id holding its first delivery day
    (any evidence) and the (day, organism) pairs of its laboratory rows, a
    handful per id; the batches log each updated id's current state.
    """
    raw = raw_stream(spark, source, max_files_per_trigger)
    labelled = label_organisms(raw.withColumn("_taxon", lenient_long("taxon_id")), pathogens, key="_taxon")
    rows = labelled.select("id", utc_date("fetched_at").alias("fetch_day"), "organism", is_lab().alias("is_lab"))
    per_day = rows.filter("is_lab").groupBy("fetch_day", "organism").agg(F.count(F.lit(1)).alias("records"))
    run_available(
        per_day.writeStream.outputMode("update").foreachBatch(_log_writer(f"{out_root}/records")),
        f"{checkpoint}/records",
    )
    per_id = rows.groupBy("id").agg(
        F.min("fetch_day").alias("first_day"),
        F.collect_set(F.when(F.col("is_lab"), F.struct("fetch_day", "organism"))).alias("lab_pairs"),
    )
    run_available(
        per_id.writeStream.outputMode("update").foreachBatch(_log_writer(f"{out_root}/ids")),
        f"{checkpoint}/ids",
    )
    return snapshot_day_counts_result(spark, out_root)


def snapshot_day_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    records = _latest_per_key(
        _read_log(spark, f"{out_root}/records", DAY_RECORDS), ["fetch_day", "organism"], ["records"]
    )
    ids = _latest_per_key(_read_log(spark, f"{out_root}/ids", ID_FIRST_DAY), ["id"], ["first_day", "lab_pairs"])
    new_ids = (
        ids.select("id", "first_day", F.explode("lab_pairs").alias("p"))
        .filter(F.col("p.fetch_day") == F.col("first_day"))
        .groupBy(F.col("p.fetch_day").alias("fetch_day"), F.col("p.organism").alias("organism"))
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    return records.join(new_ids, ["fetch_day", "organism"], "left").select(
        "fetch_day", "organism", "records", F.coalesce(F.col("new_ids"), F.lit(0)).cast("long").alias("new_ids")
    )


# First delivery of each record -------------------------------------------------

FIRST_DELIVERY = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("first_snapshot_file", T.StringType()),
        T.StructField("first_fetched_at", T.TimestampType()),
        T.StructField("measurement_value", T.DoubleType()),
    ]
)
DELIVERIES = T.StructType(
    [T.StructField("record_id", T.StringType()), T.StructField("deliveries", T.LongType())]
)


def stream_dedup_records(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each record once, at its first delivery, when that delivery is a laboratory row.

    A streaming aggregation per id keeps the earliest delivery (``min_by`` on
    the fetch time) and the delivery count.  The batch that first sees an id
    writes its first-delivery row, once; every batch writes the updated
    delivery counts of the ids it touched.
    """
    raw = raw_stream(spark, source, max_files_per_trigger)
    rows = _stamped(
        raw.select(
            "id",
            "snapshot_file",
            "fetched_at",
            is_lab().alias("is_lab"),
            lenient_double("measurement_value").alias("value"),
        )
    )
    per_id = (
        rows.groupBy("id")
        .agg(
            F.min_by(F.struct("fetched_at", "snapshot_file", "is_lab", "value"), "fetched_at").alias("first"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("_seen_at").alias("_first_seen"),
            F.max("_seen_at").alias("_last_seen"),
        )
        .withColumn("_new", _first_seen_now())
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each use of the batch updates the state of all its ids again, so it is used once.
        updated = store(batch.select("id", "first", "deliveries", "_new"), "updated-ids")
        updated.filter(F.col("_new") & F.col("first.is_lab")).select(
            F.col("id").alias("record_id"),
            F.col("first.snapshot_file").alias("first_snapshot_file"),
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("first.value").alias("measurement_value"),
        ).write.mode("overwrite").parquet(f"{out_root}/firsts/batch_id={batch_id}")
        updated.select(F.col("id").alias("record_id"), "deliveries").write.mode("overwrite").parquet(
            f"{out_root}/deliveries/batch_id={batch_id}"
        )

    run_available(per_id.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return dedup_result(spark, out_root)


def dedup_result(spark: SparkSession, out_root: str) -> DataFrame:
    firsts = _read_log(spark, f"{out_root}/firsts", FIRST_DELIVERY).drop("batch_id")
    log = _read_log(spark, f"{out_root}/deliveries", DELIVERIES)
    counts = log.groupBy("record_id").agg(F.max("deliveries").alias("deliveries"))  # a count only grows
    return firsts.join(counts, "record_id", "left").select(
        "record_id", "first_snapshot_file", "first_fetched_at", "deliveries", "measurement_value"
    )
