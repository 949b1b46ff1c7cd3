"""Reading the stored source tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Every read applies the explicit schema from :mod:`amrlake.schemas`, so types
never depend on what a file happens to contain, and projections and filters
written downstream reach the Parquet scan as ``ReadSchema`` / ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy handles on the source tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def amr_raw(self) -> DataFrame:
        return self.read("amr_raw")

    @property
    def genome_metadata(self) -> DataFrame:
        return self.read("genome_metadata")

    @property
    def api_pages(self) -> DataFrame:
        return self.read("api_pages")

    @property
    def metadata_responses(self) -> DataFrame:
        return self.read("metadata_responses")

    @property
    def pathogens(self) -> DataFrame:
        return self.read("pathogens")

    @property
    def drug_panels(self) -> DataFrame:
        return self.read("drug_panels")

    @property
    def regions(self) -> DataFrame:
        return self.read("regions")
