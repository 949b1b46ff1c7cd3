"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from amrlake.llm import spelling


def _edits(a: str, b: str) -> int:
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_one_edit_matches_the_full_table():
    draw = random.Random(1)
    words = ["".join(draw.choices("abé", k=draw.randint(0, 5))) for _ in range(120)]
    assert all(spelling.one_edit_apart(a, b) == (_edits(a, b) == 1) for a in words for b in words)


@pytest.mark.parametrize("part_words", [2000, 7])
def test_forms_match_a_comparison_of_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    draw = random.Random(2)
    counts = {"".join(draw.choices("aelrxÿ", k=draw.randint(3, 6))): draw.choice([1, 2, 10, 60, 400]) for _ in range(400)}
    rows = [*counts.items(), (None, 3), ("aaa", None)]
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long").withColumn("root", F.lit(1))).collect()

    near = {a: [b for b in counts if _edits(a, b) == 1] for a in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert len(found) == len(counts)
    assert any(form[w] and form[form[w]] for w in counts)


def test_words_of_odd_texts(spark):
    rows = [(1, "Über-STRASSE don't Émileİx"), (1, "strasse"), (2, None), (3, ""), (4, "123 ...")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("own"))
    words = spelling.written_words(documents, min_chars=3)
    assert sorted(r.word for r in words.collect()) == ["don", "strasse", "strasse", "Émile", "Über"]
    assert [tuple(r) for r in spelling.frequent_words(words, min_count=2).collect()] == [("strasse", 2)]
    assert spelling.group_spellings(spelling.frequent_words(words.limit(0))).count() == 0
