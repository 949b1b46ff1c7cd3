"""Keyed merges into stored tables: records by record id, metadata by isolate.

The winner of a merge is chosen by version rather than by arrival, so merging the same input
again, or replaying older input, leaves the result unchanged.

Records are stored by snapshot day, each day a table of its own with the day's latest row per
id.  Merging a day reads and writes that day only; the latest version of an id over all days is
picked on reading.  Rows are kept whatever their evidence: a later prediction hides the id from
the laboratory view and stops an older laboratory version from coming back on a replay.

Metadata is one stored table, small beside the records, and each merge writes its next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.functions import snapshot_date
from amrlake.plans.enrichment import latest_metadata
from amrlake.plans.records import latest_versions, normalize_records
from amrlake.sources.storage import VersionedTable, subfolders

RAW_STATE_COLUMNS = tuple(schemas.AMR_RAW.fieldNames())


def snapshot_days(raw: DataFrame) -> dict[str, list[str]]:
    """The snapshot files of each day, days ascending (a file per pathogen and day, a short list)."""
    files = raw.select("snapshot_file", snapshot_date("snapshot_file").alias("day")).distinct()
    days: dict[str, list[str]] = {}
    for row in files.where("day is not null").orderBy("day", "snapshot_file").collect():
        days.setdefault(row.day, []).append(row.snapshot_file)
    return days


def merge_snapshot_day(spark: SparkSession, raw: DataFrame, day: str, files: list[str], table_root: str) -> str:
    """Merge the rows of one day's snapshot files into that day's stored rows; returns their new folder.

    The files are named in the filter, so Parquet skips the row groups of other days.
    """
    table = VersionedTable(spark, f"{table_root.rstrip('/')}/day={day}")
    rows = raw.filter(F.col("snapshot_file").isin(files)).select(*RAW_STATE_COLUMNS)
    if table.exists():
        rows = rows.unionByName(table.read().select(*RAW_STATE_COLUMNS))
    return table.write(latest_versions(rows))


def upsert_records(
    spark: SparkSession, raw: DataFrame, pathogens: DataFrame, table_root: str
) -> DataFrame:
    """Merge snapshots day by day (in day order) and return the laboratory record view.

    After all days the view equals :func:`~amrlake.plans.records.load_latest_records`.
    """
    for day, files in snapshot_days(raw).items():
        merge_snapshot_day(spark, raw, day, files, table_root)
    return stored_records(spark, pathogens, table_root)


def stored_records(spark: SparkSession, pathogens: DataFrame, table_root: str) -> DataFrame:
    """The laboratory records among the latest versions of all stored days, normalized."""
    days = (VersionedTable(spark, folder).latest_path() for folder in subfolders(spark, table_root))
    stored = [path for path in days if path is not None]
    rows = spark.read.schema(schemas.AMR_RAW).parquet(*stored) if stored else spark.createDataFrame([], schemas.AMR_RAW)
    return normalize_records(latest_versions(rows), pathogens)


METADATA_STATE_COLUMNS = tuple(schemas.GENOME_METADATA.fieldNames())


def merge_metadata_fetches(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per isolate, the row of the latest fetch among stored and incoming rows.

    Values are taken as they are: a later fetch with a NULL country replaces an
    earlier country.
    """
    rows = incoming.select(*METADATA_STATE_COLUMNS)
    if stored is not None:
        rows = stored.select(*METADATA_STATE_COLUMNS).unionByName(rows)
    return latest_metadata(rows, with_fetched_at=True).select(*METADATA_STATE_COLUMNS)


def upsert_genome_metadata(spark: SparkSession, fetched: DataFrame, table_root: str) -> DataFrame:
    """Merge a batch of metadata fetches into the stored dimension and return it."""
    table = VersionedTable(spark, table_root)
    stored = table.read() if table.exists() else None
    return spark.read.parquet(table.write(merge_metadata_fetches(stored, fetched)))
