"""Bounded, repeatable samples for fitting, and the small numeric helpers that models share.

Only fitting uses samples.  A sample is chosen by the hash of the document id, so reruns
and retried tasks see the same rows, and its size is a parameter, so the rows that reach
the Spark driver stay bounded whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def hashed_share(key: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on ``key`` alone, spread evenly over keys."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def sample_rows(rows: DataFrame, key: str, expected: int, seed: int = 0) -> DataFrame:
    """About ``expected`` rows, chosen by the hash of ``key``; never more than twice as many."""
    share = expected / max(rows.count(), 1)
    return rows.where(hashed_share(F.col(key), seed) < share).limit(2 * expected)


def sample_labelled(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int, seed: int = 0
) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """Texts with label 0 or 1, about ``per_class`` of each, and how many labels of each there are.

    Texts longer than ``max_chars`` are not used for fitting.  Rows with a NULL text or label
    are skipped.  Only the sampled ids are broadcast, so no text is shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where(F.col("_label").isin(0, 1))
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col("_label") == value) & (hashed_share(F.col("doc_id"), seed) < per_class / count))
    ids = known.where(chosen).limit(4 * per_class)
    texts = (
        documents.select("doc_id", "text")
        .where(F.char_length("text") <= max_chars)
        .join(F.broadcast(ids), "doc_id")
        .select("doc_id", "text", "_label")
    )
    rows = sorted(texts.collect(), key=lambda r: (r["doc_id"], r["_label"]))
    return [(r["text"], r["_label"]) for r in rows], counts


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-7) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the last coefficient is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    share = weights / weights.sum()
    for _ in range(40):
        p = sigmoid(x @ w)
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (share * (labels - p)) - ridge * w)
        w += np.clip(step, -50, 50)
        if np.abs(step).max() < 1e-6:
            break
    return w
