"""Fingerprints and links compared with direct computation on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from amrlake.llm import simhash, winnowing
from amrlake.operators.graph import connected_components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def _groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_simhash_follows_its_definition():
    text = "The Quick\tbrown fox jumps over The quick brown"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) % (1 << 64) == expected
    assert simhash.fingerprint("One two", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def _close_prints(count: int) -> dict[int, int]:
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {}
    while len(prints) < count:
        value = draw.choice(centres)
        for bit in draw.sample(range(64), draw.randint(0, 5)):
            value ^= 1 << bit
        if value not in prints.values():
            prints[len(prints)] = value
    return prints


def test_grid_join_finds_the_same_groups_as_all_pairs(spark, monkeypatch):
    prints = _close_prints(150)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    rows = spark.createDataFrame(signed, "node long, print long")
    expected = _groups(prints, 3)
    for crowded in (1000, 5):  # the second run sends most cells through the block comparison
        monkeypatch.setattr(simhash, "DENSE_CELL", crowded)
        found = {r.node: r.component for r in connected_components(simhash.close_pairs(rows, 3)).collect()}
        assert {i: found.get(i, i) for i in prints} == expected


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(random.Random(1).choices(WORDS, k=400))
    rows = [(5, base), (2, base.upper()), (9, base + " omega"), (3, None), (4, ""), (7, "something else entirely here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("kept"))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert found == {5: 2, 2: 2, 9: 2, 3: 3, 4: 3, 7: 7}
    kept = simhash.keep_one_of_each(documents)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7] and kept.columns == documents.columns
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_winnowing_chooses_the_rightmost_smallest_hash():
    text = "".join(random.Random(2).choices("abc", k=300)) + "z" * 80
    hashes = winnowing.rolling_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"), 7)
    assert len(hashes) == len(text) - 6 and len(set(hashes[300:])) == 1
    expected = {}
    for start in range(len(hashes) - 10 + 1):
        window = hashes[start : start + 10]
        at = start + max(i for i, h in enumerate(window) if h == window.min())
        expected[at] = int(hashes[at])
    chosen, positions = winnowing.chosen_hashes(text, 7, 10)
    assert dict(zip(positions.tolist(), chosen.tolist())) == expected


def test_shared_passage_shares_a_hash_at_matching_positions():
    draw = random.Random(3)
    passage = "".join(draw.choices("abcdefgh ", k=winnowing.GRAM + winnowing.WINDOW - 1))
    a, b = ("".join(draw.choices("ijklmnop ", k=n)) + passage + "q" * 50 for n in (40, 333))
    (ha, pa), (hb, pb) = winnowing.chosen_hashes(a), winnowing.chosen_hashes(b)
    assert 333 - 40 in {q - p for h, p in zip(ha, pa) for k, q in zip(hb, pb) if h == k}


def test_short_texts_stay_like_their_edited_copies(spark):
    draw = random.Random(4)
    rows = []
    for i in range(700):
        size = 30 + i // 10
        text, other = ("".join(draw.choices("abcdefgh ", k=size)) for _ in range(2))
        rows.append((i, text, text[: size - size // 3] + other[: size // 3], other))
    found = winnowing.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string"))
    assert all(r.near_edited > 0 and r.near_next == 0 for r in found.collect())


def test_likeness_of_odd_texts(spark):
    rows = [(1, "some text", "some text", ""), (2, None, "", None), (3, "x", "y", "x")]
    found = winnowing.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string"))
    assert {r.doc_id: (r.n_chars, r.near_edited, r.near_next) for r in found.collect()} == {
        1: (9, 1.0, 0.0),
        2: (0, 1.0, 1.0),
        3: (1, 0.0, 1.0),
    }
