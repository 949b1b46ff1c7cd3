"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from amrlake.llm import lexical_search


def _terms(text: str | None) -> list[str]:
    small = lambda m: m[0].lower()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", small, text or ""))


def _expected(documents, queries, top):
    counts = [(i, Counter(_terms(t))) for i, t in documents if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in set(queries):
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            held = [t for t in set(_terms(text)) if t in c]
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in held), i))
        rows += [(item_id, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("postings", [4_000_000, 500])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "RANGE", 16)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "A1"]
    text = lambda: draw.choice([" ", "-", "\n"]).join(draw.choices(words, [1 / (i + 1) for i in range(63)], k=draw.randint(1, 60)))
    documents = [(i, text()) for i in range(700)]
    documents += [(i + 700, t) for i, t in documents[:50]]  # copies, which tie
    documents += [(2000, None), (2001, ""), (2002, "..."), (None, "w1 w2"), (2003, "w40 " * 30_000)]
    draw.shuffle(documents)
    queries = [(i, text()) for i in range(12)] + [(20, None), (21, "unseen"), (0, "w50 É"), (0, "w50 É")]
    found = lexical_search.search(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3).withColumn("score", F.lit("own")),
        spark.createDataFrame(queries, "item_id long, text string").withColumn("doc_id", F.lit("own")),
        top=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(documents, [q for q in queries if q[1]], 7)


def test_empty_tables_give_no_rows(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(some.limit(0), queries).count() == 0
    assert lexical_search.search(some, queries.limit(0)).count() == 0
