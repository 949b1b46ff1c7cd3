"""Quality classifier that compares how well good and bad text explain a document.

Two zstandard dictionaries are built, one from text labelled good and one from text
labelled bad.  A document is compressed with each.  The difference of the two sizes,
divided by their sum, says which kind of text it resembles; a logistic curve turns it
into a score.  The curve also sees how far the document compresses at all, because text
that only repeats itself is small under either dictionary.

The whole text is compressed.  NULL and empty texts score 0.  Without labelled text of
both kinds nothing can be told apart, and every other text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.llm.learning import fit_logistic, sample_labelled, sigmoid

DICTIONARY_BYTES = 110_000
PASSAGE_CHARS = 500
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve over (size difference, log of the compressed share)."""

    good: bytes
    bad: bytes
    curve: tuple[float, ...]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        sizes = compressed_sizes(self.good, self.bad, texts)
        score = sigmoid(_features(sizes) @ np.array(self.curve[:-1]) + self.curve[-1])
        return np.where(sizes[:, 2] > 0, score, 0.0)


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, level=LEVEL, write_content_size=False)


def compressed_sizes(good: bytes, bad: bytes, texts: Iterable[str | None]) -> np.ndarray:
    """Per text: bytes with the good dictionary, with the bad one, and uncompressed."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    frame = len(with_good.compress(b"")) - 1  # headers say nothing about a text
    rows = []
    for text in texts:
        raw = text.encode() if text else b""
        good_bytes, bad_bytes = len(with_good.compress(raw)) - frame, len(with_bad.compress(raw)) - frame
        rows.append((good_bytes, bad_bytes, len(raw)))
    return np.array(rows, dtype=float).reshape(-1, 3)


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, raw = sizes.T
    return np.column_stack([(bad - good) / (bad + good), np.log(good / np.maximum(raw, 1))])


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the middle of each text; with too little to train on, the text itself."""
    starts = (max(0, (len(t) - PASSAGE_CHARS) // 2) for t in texts)
    passages = [t[k : k + PASSAGE_CHARS].encode() for t, k in zip(texts, starts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(passages)[-DICTIONARY_BYTES:]


def fit(labelled: list[tuple[str, int]], class_counts: dict[int, int]) -> QualityModel | None:
    """Fit on (text, label) pairs: every other one for the dictionaries, the rest for the curve.

    ``class_counts`` are the labels' frequencies in the corpus, which the curve restores.
    """
    parts = {y: [t for t, label in labelled if label == y and t] for y in (0, 1)}
    if min(len(p) for p in parts.values()) < 2:
        return None
    good, bad = _dictionary(parts[1][::2]), _dictionary(parts[0][::2])
    rest = [(t, y) for y in (0, 1) for t in parts[y][1::2]]
    labels = np.array([y for _, y in rest])
    weights = np.array([class_counts[y] / len(parts[y][1::2]) for _, y in rest], dtype=float)
    curve = fit_logistic(_features(compressed_sizes(good, bad, [t for t, _ in rest])), labels, weights)
    return QualityModel(good, bad, tuple(curve))


def fit_quality(
    documents: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000
) -> QualityModel | None:
    """Fit on about ``per_class`` labelled documents of each kind, none over ``max_chars`` long."""
    return fit(*sample_labelled(documents, labels, "quality", per_class, max_chars))


def quality_score(model: QualityModel | None) -> Callable[[Column], Column]:
    """A column function: the score of a text column, 0 to 1, higher for better text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None:
                yield texts.fillna("").ne("").astype(float) * 0.5
            else:
                yield pd.Series(model.scores(texts))

    return score
