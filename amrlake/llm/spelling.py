"""Spelling variants: words that differ by one letter, and the common form each one stands for.

Words are dealt into blocks by length and by how many of their letters fall into each of two
letter groups.  One inserted, deleted or replaced letter moves a word to one of a few neighbouring
blocks, so only those meet.  Where two blocks meet, the product of their letter-count matrices
(a Gram matrix) gives the squared distance of every pair of words at once.  One edit changes at
most two counts by one, so pairs at a distance of two or less remain, and their letters are then
compared in order.

A block with very many words is cut into parts of at most ``PART_WORDS``, and parts meet one
another in separate tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.sources.storage import store

LETTERS = r"[A-Za-zÀ-ÿ]"
LETTER_GROUPS = ("aeiou", "lnrst")
PART_WORDS = 2000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK = ("length", *(f"group_{i}" for i in range(len(LETTER_GROUPS))))


def written_words(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """A row with ``doc_id`` and ``word`` for every run of at least ``min_chars`` letters, A-Z in lower case.

    NULL and empty texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def frequent_words(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Each distinct ``word`` of at least ``min_chars`` letters and how often it occurs, ``n``."""
    counted = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def letter_counts(words: list[str], letters: np.ndarray) -> np.ndarray:
    """How often each of ``letters`` (sorted code points) occurs in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    cells = np.bincount(row * len(letters) + np.searchsorted(letters, codes), minlength=len(words) * len(letters))
    # Products of counts stay exact in single precision for all but absurdly long words.
    exact = np.float32 if max(map(len, words)) < 2000 else np.float64
    return cells.reshape(len(words), -1).astype(exact)


def near_in_blocks(homes: list[str], guests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs ``(home, guest)`` that are one edit apart."""
    letters = np.unique(np.frombuffer("".join(homes + guests).encode("utf-32-le"), dtype="<u4"))
    a, b = letter_counts(homes, letters), letter_counts(guests, letters)
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * (a @ b.T)
    i, j = np.nonzero(squared <= 2)
    near = np.fromiter((one_edit_apart(homes[x], guests[y]) for x, y in zip(i, j)), dtype=bool, count=len(i))
    return i[near], j[near]


def _moves() -> list[tuple[int, ...]]:
    """How one edit can change a word's block: first no change, then each change in one direction only."""
    groups = len(LETTER_GROUPS)
    units = [tuple(int(i == j) for j in range(groups)) for i in range(groups + 1)]
    replaced = [(0, *(x - y for x, y in zip(a, b))) for a, b in combinations(units, 2)]
    return [(0,) * (groups + 1), *replaced, *((1, *unit) for unit in units)]


def _block_columns() -> dict[str, Column]:
    length = F.char_length("word")
    return {"length": length} | {
        name: length - F.char_length(F.translate("word", group, "")) for name, group in zip(_BLOCK[1:], LETTER_GROUPS)
    }


def near_words(words: DataFrame) -> DataFrame:
    """For distinct words with counts ``n``, each pair one edit apart, once: ``a``, ``n_a``, ``b``, ``n_b``."""
    placed = store(words.select("word", "n", *(c.alias(k) for k, c in _block_columns().items())), "spelling-blocks")
    parts = F.ceil(F.count("*") / PART_WORDS).cast("int")
    blocks = placed.groupBy(*_BLOCK).agg(parts.alias("parts"))
    moves = F.explode(F.array(*(F.struct(*(F.lit(d).alias(k) for k, d in zip(_BLOCK, move))) for move in _moves())))
    home = blocks.withColumn("move", moves)
    moved = [F.col(k) + F.col(f"move.{k}") for k in _BLOCK]
    guest = blocks.select(*(F.col(k).alias(f"guest_{k}") for k in _BLOCK), F.col("parts").alias("guest_parts"))
    met = home.join(guest, [m == F.col(f"guest_{k}") for k, m in zip(_BLOCK, moved)])
    same = F.greatest(*(F.abs(f"move.{k}") for k in _BLOCK)) == 0
    met = store(met.withColumn("same", same).withColumn("meeting", F.monotonically_increasing_id()).drop("move"), "spelling-meetings")

    def dealt(side: str, own: str, other: str, keys: list[str]) -> DataFrame:
        """The words of one side of each meeting, one copy for every part of the other side."""
        rows = placed.join(met.select("meeting", "same", "parts", "guest_parts", *(F.col(x).alias(k) for x, k in zip(keys, _BLOCK))), list(_BLOCK))
        part = F.pmod(F.xxhash64("word"), F.col(own)).cast("int")
        return rows.select(
            "meeting", "same", "word", "n", F.lit(side == "home").alias("home"), part.alias("part"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"),
        ).select(
            "meeting", "same", "word", "n", "home",
            F.col("part" if side == "home" else "other").alias("i"), F.col("other" if side == "home" else "part").alias("j"),
        )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")
        home, guest = group[group["home"]], group[~group["home"]]
        if home.empty or guest.empty:
            return pd.DataFrame({"a": [], "n_a": [], "b": [], "n_b": []})
        i, j = near_in_blocks(home["word"].tolist(), guest["word"].tolist())
        a, b = home.iloc[i], guest.iloc[j]
        found = pd.DataFrame({"a": a["word"].values, "n_a": a["n"].values, "b": b["word"].values, "n_b": b["n"].values})
        return found[found["a"] < found["b"]] if group["same"].iloc[0] else found

    both = dealt("home", "parts", "guest_parts", list(_BLOCK)).unionByName(
        dealt("guest", "guest_parts", "parts", [f"guest_{k}" for k in _BLOCK])
    )
    return both.groupBy("meeting", "i", "j").applyInPandas(compare, "a string, n_a long, b string, n_b long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """For ``word`` and its ``form``, the ``root`` reached by following forms to the last one."""
    steps = store(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = store(
            steps.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-forms",
        )
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word's common form: the most frequent word one edit away, if it occurs ``times`` as often.

    Takes words with their counts ``n``; rows of the same word add up, and NULL words or counts are
    left out.  Returns ``word``,
    ``form`` (NULL if none; the first in code-point order on ties), ``root`` (where following forms
    ends; the word itself without a form), ``n``, ``n_near`` (how many words are one edit away)
    and ``form_n``.
    """
    counted = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n"))
    words = store(counted, "spelling-words")
    pairs = store(near_words(words), "spelling-pairs")
    each_way = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = each_way.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= times * F.col("n")
    judged = store(
        words.join(best, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-judged",
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
