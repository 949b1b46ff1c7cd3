"""The text operators applied to the stored tables.

Each function takes a SparkSession and the folder holding ``documents``, ``labels``,
``benchmark`` and ``pages``, one Parquet dataset each.  It covers every row and every whole
text, and returns one row per document or page unless it says otherwise.

Models learn from labelled documents outside a held-out third, which is chosen by a
checksum of the document id, so that accuracy can be measured on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.llm import (
    chat,
    decontamination,
    language,
    lexical_search,
    mixing,
    quality,
    secret_scan,
    set_similarity,
    simhash,
    toxicity,
    warc,
)
from amrlake.sources.storage import store
from amrlake.sources.tables import table_path

TOXIC_FROM = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out() -> Column:
    """Whether a document is kept out of all learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _predicted(score: Column, threshold: float) -> Column:
    return (score >= threshold).cast("int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good (score 0.5 or more)."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    score = quality.quality_score(quality.fit_quality(documents, labels.where(~held_out())))
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", _predicted(F.col("score"), 0.5))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit_toxicity(documents.where(~held_out()), labels.where(~held_out()))
    score = toxicity.toxicity_score(model)
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", _predicted(F.col("score"), TOXIC_FROM))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    documents = _table(spark, root, "documents")
    identify = language.identify_language(language.reference_texts(documents.where(~held_out())))
    found = documents.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing at least 90% of their three-word shingles, as groups."""
    return set_similarity.similar_documents(_table(spark, root, "documents"), shingle=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, exact or edited, with the item and the place."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), top=10)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many each rule finds, a digest of those, and all spans."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    by_rule = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id",
        *(_count_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_places(by_rule), 256).alias("base_sha256"),
        _places(F.col("secrets")).alias("spans"),
    )


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def _places(secrets: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its WARC record describes it, after writing and reading the archives."""
    return warc.archive_pages(_table(spark, root, "pages")).drop("url")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words in a training mix of one and a half times the corpus, in training order.

    Sources weigh 5, 2, 1 and so on by name.  Documents that are not used come last.
    """
    documents = _table(spark, root, "documents")
    schedule = store(mixing.ramped_schedule(documents), "mix-schedule")
    plan = mixing.plan_mix(documents, schedule).withColumn("position", F.get("positions", F.lit(0)))
    return plan.orderBy(F.asc_nulls_last("position"), "doc_id")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation and read it back: its turns, and the text under the loss mask."""
    formatted = chat.format_branches(chat.conversation_messages(conversations))
    learned = chat.learned_text(F.col("formatted"), F.col("loss_spans"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        F.substring_index("leaf", ":", 1).cast("long").alias("conv_id"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        learned.alias("learned"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
