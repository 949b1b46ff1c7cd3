"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from amrlake.llm import set_similarity


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def _groups(rows, size, percent):
    sets = {i: _shingles(t, size) for i, t in rows}
    first = {i: i for i in sets}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                first[high] = low
    return {(i, len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("crowd,block,size,percent", [(200, 500, 3, 90), (3, 20, 3, 90), (3, 20, 5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, crowd, block, size, percent):
    monkeypatch.setattr(set_similarity, "CROWD", crowd)
    monkeypatch.setattr(set_similarity, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(set_similarity, "COUNTERS", 300)
    draw = random.Random(4)
    words = lambda n: draw.choices([f"w{i}" for i in range(300)], k=n)
    line = words(12)  # held by every other document
    texts = [words(draw.randint(1, 80)) + line * draw.randint(0, 1) for _ in range(60)]
    for _ in range(120):  # copies with a few changed, added or missing words
        copy = list(draw.choice(texts[:8]))
        for _ in range(draw.randint(0, 4)):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randint(0, 1)] = words(draw.randint(0, 1))
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (906, "w1 " * 30_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("own"))
    found = set_similarity.similar_documents(documents.repartition(3), size, percent).collect()
    expected = _groups(rows, size, percent)
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 30


def test_frequent_shingles_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "COUNTERS", 50)
    rows = [(i, f"a{i} b{i} c{i}" + " often seen" * (i % 3 == 0)) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = set_similarity.frequent_shingles(documents.repartition(4), 2)
    assert set_similarity.shingle_set("often seen", 2)[0] in found and len(found) <= 50
    assert np.array_equal(found, np.sort(found))


def test_rows_without_ids_or_without_documents(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (3, "a b c d"), (3, "x y z"), (4, "x y z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.component_id) for r in set_similarity.similar_documents(documents).collect())
    assert found == [("3", 3), ("3", 3), ("4", 3), ("5", 3), ("None", 3)]
    assert set_similarity.similar_documents(documents.limit(0)).count() == 0
