"""From raw documents to a training mix.

Each stage takes a SparkSession, the documents that the stage before it kept, and the folder
with the other tables (``labels``, ``benchmark``).  It returns documents with the same
columns; the last one adds each document's place in the training order.

1. Documents that the quality classifier rejects go.
2. Of documents that are almost equal, the one with the smallest id stays.
3. Documents that hold benchmark items go.
4. Secrets are replaced by a mark.
5. Sources are mixed to their target weights and put in training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.llm import decontamination, mixing, quality, secret_scan, simhash
from amrlake.llm.queries import held_out
from amrlake.sources.storage import store
from amrlake.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    score = quality.quality_score(quality.fit_quality(docs, labels))
    return docs.where(score("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item, exact or edited."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _measured(docs, secret_scan.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training order of the documents, one row for each use."""
    schedule = store(mixing.ramped_schedule(docs), "mix-schedule")
    return _measured(docs, mixing.mix_documents(docs, schedule, whole=True))


def _measured(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with ``n_chars`` matching its texts, where the documents have that column."""
    if "n_chars" not in docs.columns:
        return changed
    length: Column = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", F.coalesce(length, "n_chars"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
