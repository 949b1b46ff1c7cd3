"""The stored enriched table, kept current as snapshots and metadata fetches arrive.

Each step takes the input of one or more days and stores two small tables named after its last day:
the isolates whose metadata was fetched, and the enriched rows that changed.  Changed rows are the
records delivered in those days, and earlier records of the fetched isolates.  The enriched table is the latest
row of each record over all steps.  A record whose latest version is no laboratory record leaves a
row that marks it as removed.

A step reads its own days' input and the tables stored before it, never older snapshots.  It is done when
its enriched rows are complete, so a restart goes on after the last finished step, and a repeated step
stores the same rows again.  Input that arrives late for a day is taken up by repeating the
steps from that day on.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amrlake import schemas
from amrlake.functions import utc_date
from amrlake.plans.enrichment import enrich, latest_metadata
from amrlake.plans.records import is_lab, latest_versions, normalize_records
from amrlake.plans.upserts import snapshot_days
from amrlake.sources.storage import VersionedTable, store, subfolders

_TYPES = {f.name: f.dataType for f in (*schemas.RECORDS.fields, *schemas.METADATA.fields)}
CHANGES = T.StructType(
    [T.StructField(c, _TYPES[c]) for c in schemas.ENRICHED_COLUMNS]
    + [T.StructField("removed", T.BooleanType()), T.StructField("changed_on", T.StringType())]
)


def _stored_days(spark: SparkSession, folder: str, before: str | None = None) -> dict[str, str]:
    """The finished tables under ``folder`` by day, those of days before ``before`` if given."""
    found = {path.rpartition("day=")[2]: VersionedTable(spark, path).latest_path() for path in subfolders(spark, folder)}
    return {day: path for day, path in found.items() if path and (before is None or day < before)}


def _read(spark: SparkSession, schema: T.StructType, days: dict[str, str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*days.values()) if days else spark.createDataFrame([], schema)


def _same_record(rows: DataFrame, others: DataFrame) -> Column:
    return rows["record_id"].eqNullSafe(others["id"])


def enriched_table(
    spark: SparkSession, table_root: str, before: str | None = None, isolates: DataFrame | None = None
) -> DataFrame:
    """The enriched laboratory records after all steps, or after those of days before ``before``.

    With ``isolates``, only the records of these.  The other records are left out first, and the last change
    of each record is found from its id and day alone, so whole rows are moved only for these isolates.
    """
    changes = _read(spark, CHANGES, _stored_days(spark, f"{table_root}/enriched", before))
    day = F.col("changed_on").cast("int")
    last = changes.groupBy(F.col("record_id").alias("id")).agg(F.max(day).alias("last_change"))
    rows = changes.where("not removed").withColumn("day", day)
    if isolates is not None:
        rows = rows.join(isolates.select("genome_id"), "genome_id", "left_semi")
    latest = rows.join(last, _same_record(rows, last) & (rows["day"] == last["last_change"]), "left_semi")
    return latest.select(*schemas.ENRICHED_COLUMNS)


def refresh_days(
    spark: SparkSession, new_raw: DataFrame, new_metadata: DataFrame, pathogens: DataFrame, table_root: str, last_day: str
) -> None:
    """One step: bring the enriched table up to ``last_day`` (``YYYYMMDD``) with the rows that arrived since the last step."""
    fetched = latest_metadata(new_metadata, with_fetched_at=True).select(*schemas.GENOME_METADATA.fieldNames())
    VersionedTable(spark, f"{table_root}/metadata/day={last_day}").write(fetched)
    known = {day: path for day, path in _stored_days(spark, f"{table_root}/metadata").items() if day <= last_day}
    dimension = latest_metadata(_read(spark, schemas.GENOME_METADATA, known))

    delivered = store(latest_versions(new_raw), "delivered-records")
    isolates = _read(spark, schemas.GENOME_METADATA, {last_day: known[last_day]})
    earlier = enriched_table(spark, table_root, before=last_day, isolates=isolates)
    earlier = earlier.join(delivered, _same_record(earlier, delivered), "left_anti")
    columns = schemas.ENRICHED_RECORD_COLUMNS
    changed = normalize_records(delivered, pathogens).select(*columns).unionByName(earlier.select(*columns))
    removed = delivered.where(~is_lab()).select(F.col("id").alias("record_id"), F.lit(True).alias("removed"))
    rows = enrich(changed, dimension).withColumn("removed", F.lit(False)).unionByName(removed, allowMissingColumns=True)
    VersionedTable(spark, f"{table_root}/enriched/day={last_day}").write(rows.withColumn("changed_on", F.lit(last_day)))


def _start_of(day: str) -> datetime:
    return datetime.strptime(day, "%Y%m%d").replace(tzinfo=timezone.utc)


def refresh_pending(
    spark: SparkSession, raw: DataFrame, metadata: DataFrame, pathogens: DataFrame, table_root: str, since: str | None = None
) -> DataFrame:
    """Process all days after the last finished step in order, and return the enriched table.

    Each snapshot day ends a step, which also takes the metadata fetched since the snapshot day before.
    Metadata fetched after the last snapshot makes a step of its own.  With ``since``, that day
    and all later ones are processed again.
    """
    files = snapshot_days(raw)
    fetch_day = metadata.agg(F.date_format(F.max(utc_date("fetched_at")), "yyyyMMdd")).first()[0]
    ends = sorted({*files, *([fetch_day] if fetch_day and fetch_day > max(files, default="") else [])})
    done = [day for day in _stored_days(spark, f"{table_root}/enriched") if since is None or day < since]
    after = max(done, default=None)
    for end in ends:
        if after is not None and end <= after:
            continue
        arrived = F.col("fetched_at") < F.lit(_start_of(end) + timedelta(days=1))
        if after is not None:
            arrived = arrived & (F.col("fetched_at") >= F.lit(_start_of(after) + timedelta(days=1)))
        new_raw = raw.where(F.col("snapshot_file").isin(files.get(end, [])))
        refresh_days(spark, new_raw, metadata.where(arrived), pathogens, table_root, end)
        after = end
    return enriched_table(spark, table_root)
