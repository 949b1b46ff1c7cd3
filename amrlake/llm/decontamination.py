"""Benchmark decontamination: find test passages in training text, edited copies included.

Every three-word sequence of a test item is a seed that leads from a document to the item, however
common it is, so a document's leaks depend on its own text alone.  A copy of more than ten words that
reaches the least similarity always keeps such a sequence, wherever its words were changed.  The text around a seed is
aligned with the item word by word (Smith-Waterman: a match counts 1, a replaced, missing or
added word -1).  The best score divided by the item's length is the similarity; from
``MIN_SIMILARITY`` on it is a leak.  Where too few of the item's words occur around a seed to
reach that score in any order, the alignment is left out.

Every document is scanned whole where it lies: no document text is shuffled, and a passage
shared by any number of documents makes no task longer.  Test items travel to the documents
in blocks of at most ``BLOCK_WORDS`` words; a larger benchmark takes more passes, one after another.

Words are runs of letters and digits, in lower case; in scripts written without spaces, every
character is a word.  Items with fewer than five words are too
short to tell a leak from chance and match nothing, as do NULL and empty texts.  Items over
``PASSAGE_WORDS`` words are searched for in parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.sources.storage import store

SEED_WORDS = 3
LEAST_WORDS = 5
MIN_SIMILARITY = 0.6
PASSAGE_WORDS = 200
BLOCK_WORDS = 500_000
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U000323af"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two word-number arrays, and where it ends in ``text``."""
    ramp = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1), out=new[1:])
        # A word added in the text costs 1: the best of all cells to the left, less the distance.
        row = np.maximum.accumulate(new + ramp) - ramp
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Passages:
    """Test passages as word numbers, with the word sequences that lead to them."""

    def __init__(self, items: list[tuple[int, str]]):
        parts = []
        for item_id, text in items:
            words = _WORD.findall(text.lower()) if text else []
            pieces = max(1, -(-len(words) // PASSAGE_WORDS))
            size = -(-len(words) // pieces)
            parts += [(item_id, words[i * size : (i + 1) * size]) for i in range(pieces)]
        parts = [(item_id, words) for item_id, words in parts if len(words) >= LEAST_WORDS]
        self.number = {w: i for i, w in enumerate(sorted({w for _, words in parts for w in words}))}
        self.items = [item_id for item_id, _ in parts]
        self.words = [self._numbers(words) for _, words in parts]
        found = [self._sequences(w)[1] for w in self.words]
        self.sequence = np.concatenate([np.zeros(0, np.uint64), *found])
        self.passage = np.repeat(np.arange(len(parts)), [len(f) for f in found])
        self.offset = np.concatenate([np.zeros(0, int), *(np.arange(len(f)) for f in found)]).astype(int)
        order = np.argsort(self.sequence, kind="stable")
        self.sequence, self.passage, self.offset = self.sequence[order], self.passage[order], self.offset[order]
        self.near = np.zeros(len(self.number) + 1, dtype=bool)  # scratch; the last one is for unknown words

    def _numbers(self, words: list[str]) -> np.ndarray:
        number = self.number.get
        return np.array([number(w, -1) for w in words], dtype=np.int64)

    @staticmethod
    def _sequences(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known words follow each other, and a number for each such sequence."""
        count = len(numbers) - SEED_WORDS + 1
        if count < 1:
            return np.zeros(0, int), np.zeros(0, np.uint64)
        unknown = np.concatenate([[0], np.cumsum(numbers < 0)])
        at = np.flatnonzero(unknown[SEED_WORDS:] == unknown[:-SEED_WORDS])
        mixed = np.zeros(len(at), dtype=np.uint64)
        for k in range(SEED_WORDS):
            mixed = (mixed ^ (numbers[at + k].astype(np.uint64) + np.uint64(1))) * _FACTOR
            mixed ^= mixed >> np.uint64(31)
        return at, mixed

    def _hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of sequences known from the passages, with their range in ``self.sequence``."""
        at, found = self._sequences(numbers)
        low = np.searchsorted(self.sequence, found, side="left")
        known = low < len(self.sequence)
        known[known] = self.sequence[low[known]] == found[known]
        return at[known], low[known], np.searchsorted(self.sequence, found[known], side="right")

    def leaks(self, text: str | None) -> list[dict]:
        """Test items in a text: ``item_id``, ``similarity`` and the words from ``start`` to ``end``."""
        numbers = self._numbers(_WORD.findall(text.lower()) if text else [])
        at, low, high = self._hits(numbers)
        starts: dict[int, set[int]] = {}
        for position, first, last in zip(at.tolist(), low.tolist(), high.tolist()):
            for k in range(first, last):
                starts.setdefault(int(self.passage[k]), set()).add(position - int(self.offset[k]))
        best: dict[int, dict] = {}
        for passage in sorted(starts):
            item, item_id, found = self.words[passage], self.items[passage], starts[passage]
            for start, end in self._regions(sorted(found), len(item), len(numbers)):
                region = numbers[start:end]
                if not self._can_match(region, item):
                    continue
                score, stop = align(region, item)
                similarity = score / len(item)
                if similarity >= MIN_SIMILARITY and similarity > best.get(item_id, {"similarity": 0})["similarity"]:
                    length = align(region[:stop][::-1], item[::-1])[1]
                    place = {"start": start + stop - length, "end": start + stop}
                    best[item_id] = {"item_id": item_id, "similarity": similarity} | place
        return [best[item_id] for item_id in sorted(best, key=lambda i: (i is None, i))]

    def _can_match(self, region: np.ndarray, item: np.ndarray) -> bool:
        """Whether enough of the item's words occur in the region; no alignment scores more than their number."""
        self.near[region] = True
        shared = np.count_nonzero(self.near[item])
        self.near[region] = False
        return shared / len(item) >= MIN_SIMILARITY

    @staticmethod
    def _regions(starts: list[int], length: int, words: int) -> Iterator[tuple[int, int]]:
        """Stretches of text to align: around each start, joined where they overlap."""
        slack = length // 2
        first = last = starts[0]
        for start in [*starts[1:], None]:
            if start is None or start - last > length + 2 * slack:
                yield max(0, first - slack), min(words, last + length + slack)
                first = start
            last = start


def _leaks_in(text: Column, passages: Passages) -> Column:
    kind = pa.list_(
        pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    )

    @F.arrow_udf("array<struct<item_id:bigint,similarity:double,start:bigint,end:bigint>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([passages.leaks(t) for t in texts.to_pylist()], type=kind)

    return find(text)


def _passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    words = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield sorted(((r["item_id"], r["text"]) for r in rows), key=lambda r: (r[0] is None, r))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and test item found in it.

    Returns ``doc_id``, ``item_id``, ``similarity`` (up to 1, an exact copy) and the place of the
    copy, as word numbers ``start`` and ``end`` (exclusive).  Of several copies of an item in one
    document, the most similar is given, the first on ties.
    """
    found = documents.select("doc_id").limit(0).join(
        documents.sparkSession.createDataFrame([], "item_id long, similarity double, start long, end long")
    )
    for items in _passage_blocks(benchmark):
        leaks = documents.select("doc_id", F.explode(_leaks_in(F.col("text"), Passages(items))).alias("leak"))
        found = found.unionByName(store(leaks.select("doc_id", "leak.*"), "leaks"))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for items in _passage_blocks(benchmark):
        documents = store(documents.where(F.size(_leaks_in(F.col("text"), Passages(items))) == 0), "without-leaks")
    return documents
