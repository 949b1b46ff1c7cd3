"""The history of each record: every version with the days on which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.functions import snapshot_date

_CONTENT = [name for name in schemas.RAW_FIELDS if name != "id"]


def record_history(raw: DataFrame) -> DataFrame:
    """One row per record id and version, numbered from 1, with ``valid_from`` and ``valid_to``.

    A snapshot day opens a version when any source field differs from the version before.  Of several rows of
    a day, the one fetched last counts, then the one of the greatest file name.  ``valid_to`` is the day of the
    next version, NULL for the current one: the records as known on a day are those with
    ``valid_from`` on or before it and ``valid_to`` after it or NULL.  Rows of files without a day are left out.

    All windows share one partitioning and order, so the rows are shuffled and sorted once.
    """
    per_id = Window.partitionBy("id").orderBy("valid_from", "fetched_at", "snapshot_file")
    day = F.try_to_date(snapshot_date("snapshot_file"), "yyyyMMdd")
    dated = raw.withColumn("valid_from", day).where("valid_from is not null")
    last_of_day = dated.withColumn("_next", F.lead("valid_from").over(per_id)).where(
        "_next is null or _next <> valid_from"
    )
    content = F.struct(*_CONTENT)
    before = F.lag(content).over(per_id)
    changed = last_of_day.withColumn("_changed", before.isNull() | ~before.eqNullSafe(content)).where("_changed")
    return changed.select(
        "id",
        F.row_number().over(per_id).alias("version"),
        "valid_from",
        F.lead("valid_from").over(per_id).alias("valid_to"),
        *_CONTENT,
    )
