"""Near-duplicates by shared word shingles: an exact Jaccard join, and the groups it links.

Two documents are linked when their sets of shingles overlap by at least ``percent`` of their
union.  Put all shingles of the corpus into any order, and two linked documents must then share
one of the first few of each, its prefix.  This holds for every order, so candidates have to share
a prefix shingle under each of ``ORDERS`` different ones.  Documents meet on the prefix of the
first order; the others are checked before the sets themselves are compared.

Every order puts the most frequent shingles last, so that a line that very many documents hold
does not bring them together.  The first order also ranks shingles by how many sets hold them, the
rarest first: most documents then have a prefix of shingles that nobody else has, and meet no one.
To keep this cheap, only every few shingles are counted, and these come before all others.  A signature of ``SIGNATURE_BITS`` bits, one for each odd number of
shingles hashed to it, bounds how much two sets differ and spares most comparisons.

Only different sets are compared; copies share one.  Pairs within a group of near copies are not
listed: each document is first compared with two likely partners, and then only with documents
that are still in other groups.  A shingle in the prefixes of very many documents is dealt out in
blocks over many tasks.  Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amrlake.operators.graph import connected_components
from amrlake.sources.storage import store

ORDERS = 3
SIGNATURE_BITS = 512
COUNTERS = 50_000
CROWD = 200
BLOCK_DOCUMENTS = 500
_WORDS = SIGNATURE_BITS // 64
_BLOCK = "struct<shingles: array<bigint>, left_out: int>"
_SET = f"n int, id string, signature array<bigint>, fine array<bigint>, blocks array<{_BLOCK}>"


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; those of a shorter text are all its words as one.

    Words are split at ASCII white space after lower-casing A-Z.
    """
    words = text.encode(errors="surrogatepass").lower().split() if text else []
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, runs), dtype=np.uint64))


def _prefix_size(size: int, percent: int) -> int:
    """How many first shingles of a set any linked set must hold one of."""
    return min(size, size - -(-percent * size // 100) + 1)


def _among(shingles: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which of the shingles are in ``chosen``, which is sorted."""
    if not len(chosen):
        return np.zeros(len(shingles), dtype=bool)
    return chosen[np.minimum(np.searchsorted(chosen, shingles), len(chosen) - 1)] == shingles


def _mixed(shingles: np.ndarray, order: int) -> np.ndarray:
    """A 63-bit place for each shingle, different for each order."""
    place = (shingles ^ np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15 + 2 * order)
    return (place ^ (place >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(1)


def prefix(shingles: np.ndarray, frequent: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set in one of the orders after the first; ``frequent`` ones come last."""
    size = _prefix_size(len(shingles), percent)
    if size == len(shingles):
        return shingles
    place = _mixed(shingles, order)
    place[_among(shingles, frequent)] |= np.uint64(1 << 63)
    return shingles[np.argpartition(place, size - 1)[:size]]


def prefix_blocks(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """The blocks of the first order that a set's prefix reaches into.

    The first block holds a fixed share of all shingles, about twice as many as a prefix needs; the second
    one the others, and the third one the ``frequent``.  Each comes with how many of its most common
    shingles are left out of the prefix.
    """
    room = _prefix_size(len(shingles), percent)
    every = max(1, 50 // max(1, 100 - percent))
    sampled = _mixed(shingles, 0) % np.uint64(every) == 0
    block = np.where(_among(shingles, frequent), 2, np.where(sampled, 0, 1))
    blocks = []
    for held in (shingles[block == b] for b in range(3)):
        if room > 0 and len(held):
            blocks.append((held, max(0, len(held) - room)))
            room -= len(held)
    return blocks


def signature(shingles: np.ndarray, bits: int = SIGNATURE_BITS) -> np.ndarray:
    """For each of ``bits`` slots, whether an odd number of shingles falls into it.

    Two sets differ in at least as many shingles as their signatures differ in bits.
    """
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def fine_signature(shingles: np.ndarray) -> np.ndarray:
    """A signature with at least one slot for each shingle, so that it bounds large sets closely too."""
    return signature(shingles, max(SIGNATURE_BITS, 1 << len(shingles).bit_length()))


def differing_bits(a: np.ndarray, b: np.ndarray) -> int:
    """In how many bits two signatures differ; the longer one is folded to the length of the other."""
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())


def _counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values with their counts added up, reduced to at most ``COUNTERS``.

    Reducing takes the same number off all counts, so no count is ever short by more than the sum
    of all counts divided by ``COUNTERS``.
    """
    distinct, place = np.unique(values, return_inverse=True)
    total = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    if len(distinct) > COUNTERS:
        total -= np.partition(total, -COUNTERS - 1)[-COUNTERS - 1]
        distinct, total = distinct[total > 0], total[total > 0]
    return distinct, total


def frequent_shingles(documents: DataFrame, shingle: int) -> np.ndarray:
    """Every shingle that makes up more than 2 in ``COUNTERS`` of all, and at most ``COUNTERS`` shingles.

    All documents are counted, in summaries of bounded size that add up.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, values, counts = 0, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            held, weight, waiting = [values], [counts], 0
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), shingle))
                weight.append(np.ones(len(held[-1]), dtype=np.int64))
                waiting += len(held[-1])
                if waiting > 20 * COUNTERS:
                    seen, waiting = seen + waiting, 0
                    merged = _counted(np.concatenate(held), np.concatenate(weight))
                    held, weight = [merged[0]], [merged[1]]
            seen += waiting
            values, counts = _counted(np.concatenate(held), np.concatenate(weight))
        total = np.arange(len(values) + 1) == len(values)
        rows = np.append(values.view(np.int64), 0), np.append(counts, seen), total
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["shingle", "n", "all"])

    parts = documents.select("text").mapInArrow(summarize, "shingle long, n long, all boolean")
    summed = store(parts.groupBy("all", "shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    everything = summed.where("all").agg(F.sum("n")).first()[0] or 0
    rows = summed.where(~F.col("all") & (F.col("n") > everything / COUNTERS)).select("shingle").collect()
    return np.sort(np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64))


def _described(text: Column, shingle: int, frequent: np.ndarray, percent: int) -> Column:
    """Size, identity and signatures of each text's set, and the blocks that its first prefix lies in."""

    @F.arrow_udf(_SET)
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingle_set(text.as_py(), shingle)
            blocks = [(b.view(np.int64), out) for b, out in prefix_blocks(found, frequent, percent)]
            same = xxhash.xxh3_128_hexdigest(found.tobytes())
            rows.append((len(found), same, signature(found), fine_signature(found), blocks))
        longs = pa.list_(pa.int64())
        block = pa.struct([("shingles", longs), ("left_out", pa.int32())])
        columns = zip(*rows) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(c, type=k) for c, k in zip(columns, (pa.int32(), pa.string(), longs, longs, pa.list_(block)))],
            ["n", "id", "signature", "fine", "blocks"],
        )

    return describe(text)


def first_prefixes(described: DataFrame) -> DataFrame:
    """``(node, shingle)`` for the shingles of each set's first prefix that some other set may share.

    Within its block, a set leaves out the shingles that most sets hold.
    """
    blocks = described.select("node", F.posexplode("blocks").alias("block", "of"))
    held = blocks.select("node", "block", "of.left_out", F.explode("of.shingles").alias("shingle"))
    shared = held.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    commonest = Window.partitionBy("node", "block").orderBy(F.desc("sets"), "shingle")
    return shared.withColumn("place", F.row_number().over(commonest)).where("place > left_out").select("node", "shingle")


def _linked(one: Column, other: Column, shingle: int, frequent: np.ndarray, percent: int) -> Column:
    """Whether two texts share a prefix shingle under every order after the first, and are similar enough."""

    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        for order in range(1, ORDERS):
            if not np.intersect1d(*(prefix(s, frequent, order, percent) for s in (a, b)), assume_unique=True).size:
                return False
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= percent * (len(a) + len(b) - both)

    @F.arrow_udf("boolean")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = ((shingle_set(t.as_py(), shingle) for t in pair) for pair in zip(ones, others))
        return pa.array([linked(*pair) for pair in pairs], pa.bool_())

    return compare(one, other)


def near_signatures(group: pd.DataFrame, percent: int, every: bool) -> pd.DataFrame:
    """Pairs of a group whose sizes and signatures allow a link and whose components differ.

    ``group`` has ``node``, ``component``, ``n``, ``signature`` and ``part``.  Where it has two parts, only pairs
    across them count.  Without ``every``, each document gets only its first and its nearest partner.
    """
    group = group.sort_values("node")
    nodes, sizes, part, component = (group[c].to_numpy() for c in ("node", "n", "part", "component"))
    signatures = np.stack(group["signature"].to_list()).astype(np.int64).view(np.uint64)
    across = part.min() != part.max()
    pairs = []
    for i in range(len(nodes)):
        until = i if every else len(nodes)
        bits = np.bitwise_count(signatures[:until] ^ signatures[i]).sum(axis=1, dtype=np.int64)
        near = bits * (100 + percent) <= (sizes[:until] + sizes[i]) * (100 - percent)
        near &= (component[:until] != component[i]) & (not across or part[:until] != part[i])
        found = np.flatnonzero(near)
        if len(found) and not every:
            found = np.unique([found[0], found[bits[found].argmin()]])
        pairs += [(nodes[j], nodes[i], bits[j]) for j in found.tolist()]
    return pd.DataFrame(pairs, columns=["a", "b", "bits"])


def candidate_pairs(met: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs ``(a, b)`` that meet on a prefix shingle and may be linked, but are not connected yet.

    Without ``every``, each document gets only its first and its nearest partner.
    """
    few, crowded = met.where(F.col("members") <= CROWD), met.where(F.col("members") > CROWD)
    a, b = few.alias("a"), few.alias("b")
    bits = sum((F.bit_count(F.col("a.signature")[i].bitwiseXOR(F.col("b.signature")[i])) for i in range(_WORDS)), F.lit(0))
    met_in_few = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        & (bits * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), bits.cast("long").alias("bits"))

    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    dealt = crowded.withColumn("part", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    dealt = dealt.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other", "members")
    met_in_crowds = dealt.groupBy("shingle", "i", "j").applyInPandas(
        lambda group: near_signatures(group, percent, every), "a long, b long, bits long"
    )
    pairs = met_in_few.unionByName(met_in_crowds)
    if every:
        return pairs.select("a", "b").distinct()
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b", "bits"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "bits"))))
    both_ways = both_ways.select("col.*")
    partners = both_ways.groupBy("b").agg(F.min("a").alias("first"), F.min(F.struct("bits", "a")).alias("nearest"))
    chosen = partners.select(F.explode(F.array("first", "nearest.a")).alias("a"), "b")
    return chosen.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_pairs(
    candidates: DataFrame, documents: DataFrame, described: DataFrame, linked: Callable[[Column, Column], Column], percent: int
) -> DataFrame:
    """The candidates whose texts are linked; only texts of pairs with close fine signatures are moved."""

    @F.arrow_udf("boolean")
    def close(ones: pa.Array, others: pa.Array, sizes: pa.Array) -> pa.Array:
        bits = (differing_bits(*(x.values.to_numpy() for x in pair)) for pair in zip(ones, others))
        return pa.array([b * (100 + percent) <= n * (100 - percent) for b, n in zip(bits, sizes.to_pylist())], pa.bool_())

    def with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(rows.select(F.col("node").alias(end), F.struct("*").alias(f"of_{end}")), end)
        return pairs

    pairs = with_both(candidates, described.select("node", "n", "fine"))
    pairs = pairs.where(close("of_a.fine", "of_b.fine", F.col("of_a.n") + F.col("of_b.n"))).select("a", "b")
    pairs = store(pairs, "close-pairs")
    ends = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-documents")
    texts = store(documents.join(ends, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "text"), "compared-texts")
    compared = with_both(pairs, texts).where(linked(F.col("of_a.text"), F.col("of_b.text")))
    return store(compared.select("a", "b").distinct(), "linked-pairs")


def linked_sets(documents: DataFrame, described: DataFrame, shingle: int, frequent: np.ndarray, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all documents whose sets are similar enough.

    ``described`` has one ``node`` for each different set: the smallest id of the documents with it.
    A first pass compares each document with two likely partners.  The second compares every
    candidate pair that the first has not connected.
    """
    token = Window.partitionBy("shingle")
    met = first_prefixes(described).withColumn("members", F.count("*").over(token))
    met = met.where("members > 1").join(described.select("node", "n", "signature"), "node")
    met = store(met, "met-on-shingles")
    linked = lambda one, other: _linked(one, other, shingle, frequent, percent)
    likely = candidate_pairs(met.withColumn("component", F.col("node")), percent, every=False)
    links = linked_pairs(likely, documents, described, linked, percent)
    groups = store(connected_components(links), "connected-documents")
    apart = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = F.min("component").over(token) != F.max("component").over(token)
    apart = store(apart.withColumn("several", several).where("several").drop("several"), "met-apart")
    return links.unionByName(linked_pairs(candidate_pairs(apart, percent, every=True), documents, described, linked, percent))


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct shingles ``n_shingles``, and the smallest id it is linked to.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Links chain, and ``component_id`` is the
    smallest ``doc_id`` reachable, the document's own included.  NULL texts and texts without words
    have no shingles and are linked with nothing.  Rows that share a ``doc_id`` each get the group of
    their own text; a link found for one of them counts for all.
    """
    documents = documents.select("doc_id", "text")
    frequent = frequent_shingles(documents, shingle)
    described = documents.select("doc_id", _described(F.col("text"), shingle, frequent, percent).alias("s"))
    described = store(described.select("doc_id", "s.*"), "shingle-sets")
    first = F.min_by(F.struct("n", "signature", "fine", "blocks"), "doc_id")
    distinct = described.where("n > 0 and doc_id is not null").groupBy("id")
    distinct = distinct.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), first.alias("s"))
    distinct = store(distinct.select("id", "node", "copies", "s.*"), "distinct-shingle-sets")
    groups = connected_components(linked_sets(documents, distinct, shingle, frequent, percent))
    linked = (
        distinct.join(groups, "node", "left")
        .where("copies > 1 or component is not null")
        .select("id", F.coalesce("component", "node").alias("component"))
    )
    return described.join(store(linked, "similar-groups"), "id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
