"""Ranked lexical search: the best documents for each of many queries, by Block-Max MaxScore.

A first pass counts each document's terms and keeps the ones that queries ask for.  Those
postings are then indexed in shards, each small enough for one task.  A shard keeps one
compressed block per term and range of documents, with the highest score that the block can give.

A query reads a shard range by range, and the ten best scores so far set the bar.  The terms with
the lowest bounds, which even together stay under the bar, cannot bring a document up on their
own; only documents with one of the other, essential terms are looked at.  These are dropped as
soon as the block maxima of what is left cannot lift them over the bar, before those blocks are
decompressed.  The best documents of all shards are merged by Spark.  The result is exact.

Scores are whole numbers.  With ``N`` documents that have a term, ``L`` terms in them, ``n`` in
this one, ``df`` documents that hold the term and ``tf`` of it here, a term gives
``w * (10**9 * tf // (1000 * tf + 8 * m))``, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``
and ``m = 10 + 90 * n * N // L``: BM25 with k1 = 0.8 and b = 0.9.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amrlake.sources.storage import store

QUERY_CHARS = 20_000_000
SHARD_POSTINGS = 4_000_000
RANGE = 1024
# Letters A-Z become small; other ASCII characters than letters and digits become spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    return text.encode(errors="surrogatepass").translate(_TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """A bounded block of queries: their ids, and the numbers of the distinct terms of each."""

    ids: list
    terms: list[np.ndarray]
    number: dict[bytes, int]

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Queries:
        number: dict[bytes, int] = {}
        terms = [sorted({number.setdefault(t, len(number)) for t in terms_of(text)}) for _, text in rows]
        return cls([i for i, _ in rows], [np.array(t, dtype=np.int64) for t in terms], number)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The distinct queries with a text, in blocks of about ``QUERY_CHARS`` characters."""
    rows = queries.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-(rows.agg(F.sum(F.char_length("text"))).first()[0] or 0) // QUERY_CHARS)
    for block in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Queries.of(sorted(((r["item_id"], r["text"]) for r in chosen), key=lambda r: (r[0] is None, r)))


def count_terms(documents: DataFrame, queries: Queries) -> DataFrame:
    """Per document its number of terms, and which query terms it holds how often."""
    number = queries.number
    kind = pa.struct([("size", pa.int32()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    @F.arrow_udf("size int, terms array<int>, counts array<int>")
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = terms_of(text.as_py())
            held = {number[w]: n for w, n in Counter(words).items() if w in number}
            rows.append((len(words), list(held), list(held.values())))
        size, terms, counts = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(x, type=f.type) for x, f in zip((size, terms, counts), kind)], fields=list(kind)
        )

    known = documents.where("doc_id is not null")
    return known.select(F.col("doc_id").cast("long"), count("text").alias("t")).select("doc_id", "t.*")


@dataclass
class Collection:
    """What scores need to know about all documents: their number, their terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame, queries: Queries) -> Collection:
        documents, terms = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = np.zeros(len(queries.number), dtype=np.int64)
        for term, df in holders:
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        return cls(documents, terms or 0, weights)

    def parts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The score of each posting before its term's weight."""
        m = 10 + 90 * sizes * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * m)


def _pack(numbers: np.ndarray) -> np.ndarray:
    """The numbers in the smallest unsigned type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max())))


class Shard:
    """Postings of some documents: a compressed block for each term and range of ``RANGE`` documents."""

    def __init__(
        self,
        collection: Collection,
        ids: np.ndarray,
        sizes: np.ndarray,
        held: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ):
        """``held`` is the number of postings of each document; ``terms`` and ``counts`` list them in order."""
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        self.collection, self.ids, self.sizes = collection, ids[order], sizes[order].astype(np.int64)
        doc = np.repeat(place, held)
        self.ranges = -(-len(ids) // RANGE)
        block = terms.astype(np.int64) * self.ranges + doc // RANGE
        sorted_ = np.lexsort((doc, block))
        block, doc, counts = block[sorted_], doc[sorted_], counts[sorted_].astype(np.int64)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.zeros(0, dtype=np.int64)
        best = np.maximum.reduceat(collection.parts(counts, self.sizes[doc]), starts) if len(starts) else starts
        self.best = np.zeros((len(collection.weights), self.ranges), dtype=np.int64)
        self.best.flat[block[starts]] = best
        self.blocks = {
            key: (_pack(d % RANGE), _pack(c))
            for key, d, c in zip(block[starts].tolist(), np.split(doc, starts[1:]), np.split(counts, starts[1:]))
        }

    def _postings(self, term: int, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Decompress a block: positions in its range, and the score the term gives to each."""
        at, counts = (packed.astype(np.int64) for packed in self.blocks[term * self.ranges + part])
        return at, self.collection.weights[term] * self.collection.parts(counts, self.sizes[part * RANGE + at])

    def search(self, terms: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best documents, best first; the smaller id on ties."""
        most = self.best[terms] * self.collection.weights[terms, None]
        order = np.argsort(most.max(axis=1, initial=0), kind="stable")
        terms, most = terms[order], most[order]
        together = np.cumsum(most.max(axis=1, initial=0))
        docs, scores, bar = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0
        for part in np.flatnonzero(most.sum(axis=0) > 0).tolist():
            # Later documents have larger ids and lose ties, so a score has to exceed the bar.
            below = np.cumsum(most[:, part])
            if below[-1] <= bar:
                continue
            essential = int(np.searchsorted(together, bar, side="right"))
            score = np.zeros(RANGE, dtype=np.int64)
            for k in range(essential, len(terms)):
                if most[k, part]:
                    at, gained = self._postings(int(terms[k]), part)
                    score[at] += gained
            near = np.flatnonzero(score)
            for k in range(essential - 1, -1, -1):
                near = near[score[near] + below[k] > bar]
                if not len(near):
                    break
                if most[k, part]:
                    at, gained = self._postings(int(terms[k]), part)
                    score[at] += gained
            near = near[score[near] > bar]
            if len(near):
                docs, scores = np.append(docs, part * RANGE + near), np.append(scores, score[near])
                best = np.lexsort((docs, -scores))[:top]
                docs, scores = docs[best], scores[best]
                bar = int(scores[-1]) if len(scores) == top else 0
        return self.ids[docs], scores


def _best_of_shards(counted: DataFrame, queries: Queries, collection: Collection, top: int) -> DataFrame:
    """The ``top`` documents of every shard for each query, by the query's place in its block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            terms = table["terms"].combine_chunks()
            column = lambda values: values.to_numpy(zero_copy_only=False)
            shard = Shard(
                collection,
                column(table["doc_id"]),
                column(table["size"]),
                column(terms.value_lengths()),
                column(terms.flatten()),
                column(table["counts"].combine_chunks().flatten()),
            )
            found = [shard.search(terms, top) for terms in queries.terms]
            place = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
            ids, scores = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in zip(*found))
            rows = [pa.array(place), pa.array(ids), pa.array(scores)]
            return pa.RecordBatch.from_arrays(rows, ["query", "doc_id", "score"])

        postings = 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= SHARD_POSTINGS:
                yield results()
                held, postings = [], 0
        if held:
            yield results()

    return counted.where("size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query, ranked from 1.

    Takes ``doc_id`` and ``text`` of documents, and ``item_id`` and ``text`` of queries.  Returns
    ``item_id``, ``rank``, ``doc_id`` and ``score``.  Equal scores are ranked by ``doc_id``.
    Documents without an id don't take part; NULL and empty texts have no terms and are never
    found.  Equal rows of a query count once; queries that share an id but not a text are ranked
    apart.  Rows that share a ``doc_id`` count as documents of their own.
    """
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    found = [documents.sparkSession.createDataFrame([], schema)]
    for block in query_blocks(queries):
        counted = store(count_terms(documents, block), "term-counts")
        collection = Collection.of(counted, block)
        if not collection.terms:
            continue
        best = _best_of_shards(counted, block, collection, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = documents.sparkSession.createDataFrame(
            list(enumerate(block.ids)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}"
        )
        found.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
