"""Stored tables as versioned Parquet folders.

A table lives under one root folder; every replacement or merge writes a new
``v=<n>`` sub-folder and readers take the newest one that finished (has Spark's
``_SUCCESS`` marker).  A failed or interrupted write therefore never damages the
table readers see, and a rerun simply writes the next version.  Listing the
versions reads folder names only, never data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from amrlake.session import run_folder

_VERSION = re.compile(r"^v=(\d+)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file that is not a marker or hidden file."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``, by name; none when it does not exist."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath) if status.isDirectory())


class VersionedTable:
    """A Parquet table whose replacements are new versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        fs, hpath, jvm = _fs_and_path(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(m.group(1)))
        return sorted(found)

    def exists(self) -> bool:
        return bool(self.versions())

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def latest_path(self) -> str | None:
        versions = self.versions()
        return self.version_path(versions[-1]) if versions else None

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no stored version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the next version and return its folder."""
        versions = self.versions()
        fs, hpath, jvm = _fs_and_path(self.spark, self.root)
        nxt = (versions[-1] + 1) if versions else 1
        # Skip past folders of unfinished writes instead of touching them.
        while fs.exists(jvm.org.apache.hadoop.fs.Path(self.version_path(nxt))):
            nxt += 1
        path = self.version_path(nxt)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def replace_table(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Replace a stored table in full with ``df`` and return the stored rows read back."""
    table = VersionedTable(spark, root)
    return spark.read.parquet(table.write(df))


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of a stored table."""
    return VersionedTable(spark, root).read()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to a fresh shared folder and return it read back.

    This cuts the lineage: when an executor is lost, later stages read the files again and
    nothing before them is repeated.  Spark also knows the stored size, so it picks joins by what
    a table really holds.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
