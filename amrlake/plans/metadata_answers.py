"""Recorded answers to metadata requests, merged into the stored metadata table.

An answer is good when its status is 200 and its body is one complete JSON array, or an object with an
array under ``data``.  Error objects and cut-off bodies are failures: they change nothing, and a
batch without any good answer is kept in a list of open requests.

Answers are ranked by fetch time, batch and attempt, and an isolate keeps the row of its highest
ranked answer.  So answers may be merged one batch at a time, all at once, or again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake import schemas
from amrlake.operators import latest_by
from amrlake.sources.pages import record_texts
from amrlake.sources.storage import VersionedTable, replace_table

_RANK = ("fetched_at", "batch_id", "attempt")


def is_good_answer() -> Column:
    """Whether ``status`` and ``body`` are a complete answer."""
    body = F.trim(F.col("body"), F.lit(" \t\r\n"))
    rows = F.when(body.startswith("["), F.json_array_length(body)).otherwise(
        F.json_array_length(F.get_json_object(body, "$.data"))
    )
    complete = F.try_parse_json(body).isNotNull() & body.rlike(r"[\]}]$")
    return F.coalesce((F.col("status") == 200) & complete & rows.isNotNull(), F.lit(False))


def answered_rows(responses: DataFrame) -> DataFrame:
    """The metadata rows of all good answers, one per isolate: that of the latest answer.

    Text stays as sent and other values become their compact JSON text.  Of several objects for an
    isolate in one answer the last counts.  Objects without a ``genome_id`` are skipped.
    """
    objects = responses.where(is_good_answer()).select(*_RANK, F.posexplode(record_texts(F.col("body"))).alias("place", "text"))
    rows = objects.withColumn("row", F.from_json("text", schemas.METADATA)).where("row.genome_id is not null")
    return latest_by(rows.select("row.*", *_RANK, "place"), "genome_id", F.struct(*_RANK, "place"), _STORED)


_STORED = (*schemas.METADATA_FIELDS, *_RANK)


def merge_answers(spark: SparkSession, responses: DataFrame, table_root: str) -> DataFrame:
    """Merge answers into the stored metadata table and return it.

    Isolates that were asked for but not returned keep the row they have.
    """
    table = VersionedTable(spark, table_root)
    rows = answered_rows(responses)
    if table.exists():
        rows = latest_by(table.read().unionByName(rows), "genome_id", F.struct(*_RANK), _STORED)
    return replace_table(spark, rows, table_root).select(*schemas.METADATA_FIELDS, "batch_id", "fetched_at")


def merge_open_requests(spark: SparkSession, responses: DataFrame, table_root: str) -> DataFrame:
    """Keep the stored list of requests up to date; return those without a good answer.

    Returns ``batch_id`` and the ``genome_ids`` to ask for again.
    """
    table = VersionedTable(spark, table_root)
    requests = responses.select("batch_id", "genome_ids", is_good_answer().alias("answered"))
    if table.exists():
        requests = requests.unionByName(table.read())
    known = requests.groupBy("batch_id").agg(F.max("genome_ids").alias("genome_ids"), F.max("answered").alias("answered"))
    return replace_table(spark, known, table_root).where("not answered").select("batch_id", "genome_ids")
