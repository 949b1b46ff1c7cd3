"""Each new laboratory record, passed on once with its isolate's metadata, in whatever order the two arrive.

Two streaming queries share the work.  The first keeps each record's first delivery in a streaming
aggregation and logs it when it changes.  The second reads that log and the metadata stream
together.  Each of its micro-batches stores

* ``metadata/batch_id=<n>``: the metadata fetched,
* ``waiting/batch_id=<n>``: all records that still wait after it,
* ``passed/batch_id=<n>``: the records it passes on.

A repeated micro-batch reads what the one before it left waiting and writes the same folders again, so
no record is lost or passed on twice.  A micro-batch handles the new and the waiting records
only, never those passed on before.  Of the metadata it reads all fetches, a few rows per isolate.

Both streams have to arrive in the order of ``fetched_at``, but either may run ahead of the other.
A record is therefore judged only when both have gone past the times that matter for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from amrlake import schemas
from amrlake.plans.as_of import METADATA_FIELDS, RECORD_FIELDS, metadata_periods, normalize_deliveries
from amrlake.sources.storage import path_exists, store, subfolders
from amrlake.streaming.jobs import raw_stream, run_available

WAIT_DAYS = 28
_WAIT = WAIT_DAYS * 86_400_000_000
_VALUES = [c for c in schemas.AMR_RAW.fieldNames() if c not in ("id", "fetched_at", "snapshot_file")]
FETCHES = T.StructType([schemas.GENOME_METADATA[c] for c in ("genome_id", "fetched_at", *METADATA_FIELDS)])
ENRICHED = T.StructType(
    [schemas.RECORDS[c] for c in ("record_id", *RECORD_FIELDS)]
    + [schemas.METADATA[c] for c in METADATA_FIELDS]
    + [T.StructField(c, T.TimestampType()) for c in ("delivered_at", "metadata_fetched_at")]
)
COLUMNS = ENRICHED.fieldNames()


def _deliveries_by_id(raw: DataFrame) -> DataFrame:
    """Per id its ``first`` delivery and the time ``until`` which rows came; the rows without an id make one group."""
    first = F.min(F.struct("fetched_at", "snapshot_file", *_VALUES))
    return raw.groupBy("id").agg(first.alias("first"), F.max("fetched_at").alias("until"))


def _first_rows(by_id: DataFrame) -> DataFrame:
    return by_id.where("id is not null").select("id", "first.*").select(*schemas.AMR_RAW.fieldNames())


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One raw row per id: the earliest, of several at the same time that of the smallest snapshot file."""
    return _first_rows(_deliveries_by_id(raw))


def match_metadata(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Delivered records with the metadata fetch that describes them, as far as it has arrived.

    That is the isolate's latest fetch at or before the delivery, or else its first one within
    ``WAIT_DAYS`` after it.  So an isolate's first fetch counts from ``WAIT_DAYS`` before it on, and
    every fetch until the next: a record meets one fetch at most.  The periods are stored, which
    lets Spark split an isolate with very many records over several tasks.
    """
    order = Window.partitionBy("genome_id").orderBy("known_from")
    since = F.unix_micros("known_from") - F.when(F.lag("known_from").over(order).isNull(), _WAIT).otherwise(0)
    periods = store(metadata_periods(fetches).withColumn("known_since", since), "metadata-periods")
    delivered = F.unix_micros("delivered_at")
    known = (
        (F.col("genome_id") == F.col("isolate"))
        & (F.col("known_since") <= delivered)
        & (F.col("known_until").isNull() | (F.unix_micros("known_until") > delivered))
    )
    return (
        records.join(periods.withColumnRenamed("genome_id", "isolate"), known, "left")
        .withColumnRenamed("known_from", "metadata_fetched_at")
        .select(*COLUMNS)
    )


def _settled(records_until: int, metadata_until: int) -> Column:
    """Whether nothing that may still arrive can change a matched record.

    Rows of the latest time seen may be incomplete, so a stream has to be past a time to be done with it.
    """
    delivered = F.unix_micros("delivered_at")
    has_later_fetch = F.coalesce(F.col("metadata_fetched_at") > F.col("delivered_at"), F.lit(False))
    has_fetch = F.col("metadata_fetched_at").isNotNull() & (delivered < metadata_until)
    waited = delivered + _WAIT < metadata_until
    return (delivered < records_until) & (F.col("genome_id").isNull() | has_later_fetch | has_fetch | waited)


def _latest_time(rows: DataFrame, column: str = "fetched_at") -> int:
    """The latest time in microseconds; 0 for no rows."""
    return rows.agg(F.unix_micros(F.max(column))).first()[0] or 0


def _progress(until: Column) -> list[Column]:
    """A raw row without an id, which only says how far the records have come."""
    return [(until if f.name == "fetched_at" else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.AMR_RAW]


def _log_first_deliveries(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None) -> None:
    """Log each id's first delivery, once, and again should another file of the same time replace it."""
    stamped = raw_stream(spark, source, max_files).where("id is not null").withColumn("_seen_at", F.current_timestamp())
    firsts = stamped.groupBy("id").agg(
        F.min(F.struct("fetched_at", "snapshot_file", "_seen_at", *_VALUES)).alias("first"),
        F.max("_seen_at").alias("_last_seen"),
        F.max("fetched_at").alias("_last_delivery"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each use of the batch updates the state of all its ids again, so one pass writes both kinds of rows.
        new = F.col("first._seen_at") == F.col("_last_seen")
        row = F.struct(*[(F.col("id") if c == "id" else F.col(f"first.{c}")).alias(c) for c in schemas.AMR_RAW.fieldNames()])
        later = ~new | (F.col("_last_delivery") > F.col("first.fetched_at"))
        rows = F.array_compact(F.array(F.when(new, row), F.when(later, F.struct(*_progress(F.col("_last_delivery"))))))
        batch.select(F.inline(rows)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(firsts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def stream_enrich_records(
    spark: SparkSession,
    source: str,
    metadata_source: str,
    pathogens: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take up what has landed under both sources, and return all records passed on so far.

    A record's values are those of its first delivery; it is left out if that is no laboratory
    row.  A record without metadata waits for ``WAIT_DAYS`` and is then passed on with NULLs.
    A record without a ``genome_id`` doesn't wait for metadata.
    """
    _log_first_deliveries(spark, source, f"{out_root}/firsts", f"{checkpoint}/firsts", max_files_per_trigger)
    fetches = spark.readStream.schema(schemas.GENOME_METADATA)
    if max_files_per_trigger:
        fetches = fetches.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = (
        raw_stream(spark, f"{out_root}/firsts/*")
        .select(F.struct(*schemas.AMR_RAW.fieldNames()).alias("delivery"))
        .unionByName(
            fetches.parquet(metadata_source).select(F.struct(*FETCHES.fieldNames()).alias("fetch")),
            allowMissingColumns=True,
        )
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fetched = batch.where("fetch is not null").select("fetch.*")
        fetched.write.mode("overwrite").parquet(f"{out_root}/metadata/batch_id={batch_id}")
        fetches = _read(session, f"{out_root}/metadata", FETCHES)

        before = _read(session, f"{out_root}/waiting/batch_id={batch_id - 1}", schemas.AMR_RAW)
        arrived = before.unionByName(batch.where("delivery is not null").select("delivery.*"))
        by_id = store(_deliveries_by_id(arrived), "pending-records")
        records_until = _latest_time(by_id, "until")
        pending = _first_rows(by_id)
        settled = _settled(records_until, _latest_time(fetches))
        matched = match_metadata(normalize_deliveries(pending, pathogens), fetches).withColumn("settled", settled)
        matched = store(matched, "matched-records")

        passed = matched.where("settled").select(*COLUMNS)
        passed.write.mode("overwrite").parquet(f"{out_root}/passed/batch_id={batch_id}")
        unsettled = matched.where("not settled").select(F.col("record_id").alias("id"))
        progress = session.range(1).select(*_progress(F.timestamp_micros(F.lit(records_until))))
        waiting = pending.join(unsettled, "id", "left_semi").unionByName(progress)
        waiting.write.mode("overwrite").parquet(f"{out_root}/waiting/batch_id={batch_id}")

    run_available(arrivals.writeStream.foreachBatch(step), f"{checkpoint}/arrivals")
    return passed_records(spark, out_root)


def _last_batch(spark: SparkSession, out_root: str) -> int:
    """The last micro-batch that finished; -1 for none.  Its waiting records are what it stores last."""
    folders = subfolders(spark, f"{out_root}/waiting")
    return max((int(f.rpartition("=")[2]) for f in folders if path_exists(spark, f"{f}/_SUCCESS")), default=-1)


def passed_records(spark: SparkSession, out_root: str) -> DataFrame:
    """The records passed on so far, each once, with their metadata."""
    last = _last_batch(spark, out_root)
    if last < 0:
        return spark.createDataFrame([], ENRICHED)
    passed = spark.read.schema(ENRICHED).parquet(f"{out_root}/passed")
    return passed.where(F.col("batch_id") <= last).select(*COLUMNS)


def waiting_records(spark: SparkSession, pathogens: DataFrame, out_root: str) -> DataFrame:
    """The records that still wait, as they will be passed on if nothing else arrives for them."""
    waiting = _read(spark, f"{out_root}/waiting/batch_id={_last_batch(spark, out_root)}", schemas.AMR_RAW)
    fetches = _read(spark, f"{out_root}/metadata", FETCHES)
    return match_metadata(normalize_deliveries(first_deliveries(waiting), pathogens), fetches)
