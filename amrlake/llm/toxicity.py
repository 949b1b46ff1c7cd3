"""Toxicity classifier learned from confirmed toxic text and unlabelled text alone.

Unlabelled text is a mixture: a known share of it (the class prior) is toxic too.  The
risk of calling text clean is therefore measured on the unlabelled rows minus the toxic
rows' part of it, and that estimate is kept from falling below zero, where it would only
reward over-fitting (non-negative positive-unlabelled learning).  The classifier is linear
over the words a text contains and their first four and five letters, which covers
inflected forms.

Whole texts are scored, and a repeated word counts once.  NULL and empty texts get the
score of a text without any telling word.  With no toxic example every text scores 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.llm.learning import sample_labelled, sample_rows, sigmoid

_WORD = re.compile(r"\w+")
STEMS = (4, 5)


def words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text."""
    return set(_WORD.findall(text.lower())) if text else set()


def terms(text: str | None) -> set[tuple[int, str]]:
    """Every word as (0, word), and its first n letters as (n, letters)."""
    found = words(text)
    return {(0, w) for w in found} | {(n, w[:n]) for n in STEMS for w in found}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of whole words (under 0) and of first letters (under their number)."""

    weights: dict[int, dict[str, float]]
    intercept: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return sigmoid(np.array([self._sum(words(text)) for text in texts], dtype=float))

    def _sum(self, found: set[str]) -> float:
        total = self.intercept
        for n, weight in self.weights.items():
            total += sum(weight[t] for t in weight.keys() & ({w[:n] for w in found} if n else found))
        return total


def _telling(positive: np.ndarray, unlabelled: np.ndarray, n: int, m: int) -> np.ndarray:
    """How far terms are more frequent in ``n`` toxic than in ``m`` unlabelled texts, in units of chance."""
    p, u = positive / n, unlabelled / m
    return (p - u) / np.sqrt((p + u + 1 / n) / n)


def _shared_terms(texts: list[str], least: int = 3) -> list[tuple[int, str]]:
    """Terms that at least ``least`` texts contain.

    Most terms of a corpus are in one text only.  A first pass counts hashes, so that those never
    fill the driver's memory; hashes that meet by chance are told apart by the second.
    """
    seen = np.zeros(1 << 22, dtype=np.int32)
    place = len(seen) - 1
    for text in texts:
        np.add.at(seen, np.array([hash(t) & place for t in terms(text)], dtype=int), 1)
    counts = Counter(t for text in texts for t in terms(text) if seen[hash(t) & place] >= least)
    return sorted(t for t, k in counts.items() if k >= least)


class _TermTable:
    """The known terms of many texts, as numbers one after another with the text each is from."""

    def __init__(self, texts: list[str], number: dict[tuple[int, str], int]):
        found = [np.array(sorted(number[t] for t in number.keys() & terms(x)), dtype=np.int32) for x in texts]
        self.texts = len(texts)
        self.term = np.concatenate(found)
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(f) for f in found])

    def keep(self, new_number: np.ndarray) -> None:
        """Renumber terms; those with a negative new number go."""
        term = new_number[self.term]
        self.term, self.text = term[term >= 0], self.text[term >= 0]


def fit(
    positive: list[str], unlabelled: list[str], prior: float, vocabulary: int = 3000, steps: int = 200, l2: float = 1e-5
) -> ToxicityModel | None:
    """Minimise the non-negative risk by gradient steps (Adam) over all sampled rows."""
    if not positive or not unlabelled:
        return None
    frequent = _shared_terms(positive)
    number = {t: i for i, t in enumerate(frequent)}
    toxic, mixed = _TermTable(positive, number), _TermTable(unlabelled, number)
    n, m = toxic.texts, mixed.texts
    counts = (np.bincount(t.term, minlength=len(frequent)) for t in (toxic, mixed))
    telling = _telling(*counts, n, m)
    chosen = np.argsort(-telling, kind="stable")[:vocabulary]
    chosen = chosen[telling[chosen] > 2.5]
    d = len(chosen)
    new_number = np.full(len(frequent), -1)
    new_number[chosen] = np.arange(d)
    toxic.keep(new_number)
    mixed.keep(new_number)
    ip, rp, iu, ru = toxic.term, toxic.text, mixed.term, mixed.text
    w, first, second = np.zeros(d + 1), np.zeros(d + 1), np.zeros(d + 1)
    w[d] = np.log(prior / (1 - prior))

    def gradient(items: np.ndarray, rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(items, slope[rows], d), slope.sum())

    for step in range(1, steps + 1):
        p = sigmoid(np.bincount(rp, w[ip], n) + w[d])
        u = sigmoid(np.bincount(ru, w[iu], m) + w[d])
        # Logistic loss: -log(1 - s) when called clean, -log(s) when called toxic.
        clean_risk = -np.log1p(-u).mean() + prior * np.log1p(-p).mean()
        clean_slope = gradient(iu, ru, u / m) - prior * gradient(ip, rp, p / n)
        if clean_risk >= 0:
            slope = clean_slope + prior * gradient(ip, rp, (p - 1) / n)
        else:
            slope = -clean_slope
        slope[:d] += l2 * w[:d]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights: dict[int, dict[str, float]] = {k: {} for k in (0, *STEMS)}
    for i, term in enumerate(chosen):
        length, letters = frequent[term]
        weights[length][letters] = float(w[i])
    return ToxicityModel(weights, float(w[d]))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, positives: int = 2000, unlabelled: int = 6000, max_chars: int = 20_000
) -> ToxicityModel | None:
    """Fit on about ``positives`` confirmed toxic documents and ``unlabelled`` others.

    The class prior is the share of toxic rows among the labels, taken as at least 0.001 and at most
    0.5, since the risk estimate needs both classes.  Texts over ``max_chars``
    are not used for fitting.
    """
    toxic = labels.where(F.col("toxic") == 1)
    examples, _ = sample_labelled(documents, toxic, "toxic", positives, max_chars)
    share = labels.agg(F.avg("toxic")).first()[0]
    background = sample_rows(documents.select("doc_id", "text"), "doc_id", unlabelled, seed=1)
    rows = background.where(F.char_length("text") <= max_chars).collect()
    return fit([t for t, _ in examples], sorted(r["text"] for r in rows), min(max(share or 0.0, 1e-3), 0.5))


def toxicity_score(model: ToxicityModel | None) -> Callable[[Column], Column]:
    """A column function: the probability that a text column's text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.zeros(len(texts)) if model is None else model.scores(texts))

    return score
