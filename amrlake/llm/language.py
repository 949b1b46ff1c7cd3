"""Language identification by cross-parsing: which language's text explains a document best.

For every language, a suffix automaton holds all substrings of some of its text.  A
document is parsed from left to right into the longest phrases that occur there.  Text in
the same language needs few, long phrases; the language with the fewest phrases, scaled by
the size of its reference text, wins.

Documents are parsed whole, many at a time: they are cut into blocks of ``BLOCK`` letters
that advance in step through a transition table, and a phrase ends where its block ends.
Letters are lower-cased, and any run of other characters counts as one space.  The ``COMMON`` most
frequent letters are symbols of their own, and every other letter is written as three, so that scripts
with thousands of letters are told apart too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.llm.learning import hashed_share

UNDETERMINED = "und"
BLOCK = 512
COMMON = 120
_SPACE, _OTHER = 0, 1
_LEAD = 2 + COMMON  # the first symbol of a less common letter; 64 of these and 64 for the two that follow
_REST = _LEAD + 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _squeeze(symbols: np.ndarray) -> np.ndarray:
    """Without spaces that follow a space."""
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
    return symbols[keep]


def suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that reads exactly the substrings of ``symbols``; 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


def _table(symbols: np.ndarray, width: int) -> np.ndarray:
    """Per state and symbol: twice the next state, plus one where a phrase ends before the symbol.

    The next phrase starts with that symbol.  The last column pads blocks and counts nothing.
    """
    moves = suffix_automaton(symbols.tolist())
    after_unknown = len(moves)  # a symbol that occurs nowhere is a phrase of its own
    start = np.full(width, 2 * after_unknown + 1, dtype=np.int32)
    for symbol, state in moves[0].items():
        start[symbol] = 2 * state + 1
    table = np.tile(start, (len(moves) + 1, 1))
    table[:, width - 1] = 0
    for state, following in enumerate(moves):
        if following:
            table[state, list(following)] = 2 * np.fromiter(following.values(), np.int32, len(following))
    return table.ravel()


class LanguageParser:
    """Parses texts against the reference text of each language."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        counts: Counter[int] = Counter()
        for _, text in references:
            points = _code_points(text)
            counts.update(points[_letters()[points]].tolist())
        known = [point for point, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:COMMON]]
        self.symbol_of = np.where(_letters(), _OTHER, _SPACE).astype(np.uint8)
        self.symbol_of[known] = np.arange(2, 2 + len(known))
        self.languages = [name for name, _ in references]
        # Symbols that no reference has share a column, which keeps the tables small.
        self.column = np.arange(256, dtype=np.uint8)
        references_ = [self._symbols(text) for _, text in references]
        used = np.unique(np.concatenate([np.zeros(0, np.uint8), *references_]))
        used = used[used > _OTHER]
        self.column = np.full(256, _OTHER, dtype=np.uint8)
        self.column[_SPACE], self.column[used] = _SPACE, np.arange(2, 2 + len(used))
        self.width = len(used) + 3
        references_ = [self.column[r] for r in references_]
        self.tables = [_table(r, self.width) for r in references_]
        self.bits = np.array([math.log2(len(r) + 2) for r in references_])

    def _symbols(self, text: str) -> np.ndarray:
        """The text as column numbers of the transition tables."""
        points = _code_points(text)
        symbols = self.symbol_of[points]
        rare = symbols == _OTHER
        if rare.any():
            sizes = np.where(rare, 3, 1)
            at, points = (np.cumsum(sizes) - sizes)[rare], points[rare]
            symbols = np.repeat(symbols, sizes)
            symbols[at] = _LEAD + np.minimum(points >> 12, 63)
            symbols[at + 1], symbols[at + 2] = _REST + (points >> 6 & 63), _REST + (points & 63)
        return _squeeze(self.column[symbols])

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by which share its cost is below the next language's."""
        symbols = [self._symbols(t or "") for t in texts]
        known = np.array([bool((s != _SPACE).any()) for s in symbols], dtype=bool)
        if not self.languages or not len(symbols):
            return [UNDETERMINED] * len(symbols), np.zeros(len(symbols))
        costs = self._phrases(symbols) * self.bits
        best = [self.languages[i] if k else UNDETERMINED for i, k in zip(costs.argmin(axis=1), known)]
        costs.sort(axis=1)
        margin = 1 - costs[:, 0] / costs[:, 1] if len(self.languages) > 1 else np.ones(len(symbols))
        return best, np.where(known, margin, 0.0)

    def _phrases(self, symbols: list[np.ndarray]) -> np.ndarray:
        """Phrases per text and language."""
        blocks = np.array([max(1, -(-len(s) // BLOCK)) for s in symbols])
        padded = np.full(blocks.sum() * BLOCK, self.width - 1, dtype=np.uint8)
        starts = np.concatenate([[0], np.cumsum(blocks)[:-1]])
        for start, s in zip(starts, symbols):
            padded[start * BLOCK : start * BLOCK + len(s)] = s
        steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        found = np.empty((len(symbols), len(self.tables)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(steps.shape[1], dtype=np.int64), np.ones(steps.shape[1], dtype=np.int32)
            for step in steps:
                move = table[state * self.width + step]
                phrases += move & 1
                state = move >> 1
            found[:, k] = np.add.reduceat(phrases, starts)
        return found


@lru_cache(maxsize=2)
def parser(references: tuple[tuple[str, str], ...]) -> LanguageParser:
    return LanguageParser(references)


def reference_texts(documents: DataFrame, texts: int = 80, chars: int = 400) -> tuple[tuple[str, str], ...]:
    """For each value of ``lang``, the middle ``chars`` characters of about ``texts`` documents.

    This is all that is learned, and all that reaches the driver.  Documents without text or
    language are skipped.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().collect()
    chosen = [
        (F.col("lang") == row["lang"]) & (hashed_share(F.col("doc_id"), 2) < texts / row["count"]) for row in counts
    ]
    if not chosen:
        return ()
    start = F.greatest(F.lit(1), ((F.char_length("text") - chars) / 2).cast("int"))
    passages = known.where(reduce(Column.__or__, chosen)).select("lang", F.substring("text", start, F.lit(chars)))
    found: dict[str, set[str]] = {}
    for lang, passage in passages.limit(2 * texts * len(counts)).collect():
        found.setdefault(lang, set()).add(passage)
    return tuple((lang, " ".join(sorted(found[lang]))) for lang in sorted(found))


def identify_language(references: tuple[tuple[str, str], ...]) -> Callable[[Column], Column]:
    """A column function: struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``lang`` is ``und``, with score 0, for NULL and for text without a letter.  Of languages
    that explain a text equally well, the first by name wins, with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = parser(references).predict(texts)
            yield pd.DataFrame({"lang": languages, "score": scores})

    return identify
