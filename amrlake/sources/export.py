"""Tab-separated report export."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Text is written as it is: outer spaces stay, and quotes are doubled.
_FORMAT = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a report as one tab-separated file with a header line under ``path``.

    NULL and empty text are both written as an empty field.  Reports are small
    (one row per group), so a single ordered partition keeps their stated row
    order; ``coalesce`` merges the sorted partitions in order without a shuffle.
    A rerun replaces the folder's files.
    """
    df.coalesce(1).write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue="").csv(path)


def read_tsv(spark, path: str) -> DataFrame:
    """Read an exported report back, every column as text."""
    return spark.read.options(**_FORMAT, multiLine=True).csv(path)
