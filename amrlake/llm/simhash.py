"""SimHash near-duplicates: fingerprints, a grid join that finds close ones, and their groups.

Each fingerprint is cut into two-bit segments and mapped to its bit count per segment.
Two fingerprints that differ in k bits have counts whose Manhattan distance is at most k,
so that distance is a lower bound.  The segments form ``max_bits + 3`` runs; at most
``max_bits`` runs can hold a difference, so close fingerprints agree on the counts of some
three runs.  Those counts are the grid cell on which fingerprints meet.  Pairs in a cell
pass the Manhattan bound first and are then compared bit by bit, which makes the result
exact.

Only distinct fingerprints are compared; exact copies share one.  A cell with very many
distinct fingerprints is dealt out in blocks over many tasks, and each pair of blocks
returns a spanning set of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amrlake.operators.graph import connected_components, first_reachable
from amrlake.sources.storage import store

SEED = 42
BITS = 64
DENSE_CELL = 1000
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer words
    than a shingle has one shingle: all of its words.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a bigint."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def segment_counts(print_: Column) -> Column:
    """Bit counts of the two-bit segments, each written as that many ones: 00, 10 or 11.

    Written so, the Manhattan distance of two count vectors is the number of differing bits.
    """
    shifted = F.shiftrightunsigned(print_, 1)
    either = print_.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW_BITS))
    both = print_.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(either, 1).bitwiseOR(both)


def cell_masks(max_bits: int) -> list[int]:
    """Which bits of the segment counts make up the cell, for every choice of three runs."""
    segments, runs = BITS // 2, max_bits + 3
    edges = [2 * round(segments * i / runs) for i in range(runs + 1)]
    run_bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [sum(chosen) for chosen in combinations(run_bits, 3)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in signed]


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes of all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct fingerprints ``print`` with a ``node`` number each.
    """
    masks = F.array(*(F.lit(m) for m in cell_masks(max_bits)))
    placed = prints.select("node", "print", segment_counts(F.col("print")).alias("counts")).select(
        "node", "print", "counts", F.posexplode(masks).alias("choice", "mask")
    )
    cell = Window.partitionBy("choice", "cell")
    shared = (
        placed.withColumn("cell", F.col("counts").bitwiseAND(F.col("mask")))
        .withColumn("members", F.count("*").over(cell))
        .where("members > 1")
        .select("node", "print", "counts", "choice", "cell", "members")
    )
    shared = store(shared, "simhash-cells")
    left, right = (shared.where(F.col("members") <= DENSE_CELL).alias(side) for side in ("l", "r"))
    met = left.join(
        right,
        (F.col("l.choice") == F.col("r.choice"))
        & (F.col("l.cell") == F.col("r.cell"))
        & (F.col("l.node") < F.col("r.node"))
        & (_differing(F.col("l.counts"), F.col("r.counts")) <= max_bits)
        & (_differing(F.col("l.print"), F.col("r.print")) <= max_bits),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    return met.unionByName(_dense_links(shared.where(F.col("members") > DENSE_CELL), max_bits))


def _dense_links(cells: DataFrame, max_bits: int) -> DataFrame:
    """Links inside crowded cells, found block against block."""
    blocks = F.ceil(F.col("members") / DENSE_CELL).cast("int")
    dealt = cells.withColumn("block", F.pmod(F.xxhash64("print"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    dealt = dealt.select(
        "node", "print", "choice", "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        prints, nodes = group["print"].to_numpy().view(np.uint64), group["node"].to_numpy()
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        first = first_reachable(near)
        linked = first != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[first[linked]], "b": nodes[linked]})

    return dealt.groupBy("choice", "cell", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Documents are linked when their
    fingerprints differ in at most ``max_bits`` bits, and links chain.  NULL texts, and texts
    without words, have fingerprint 0 and are linked like any other.
    """
    prints = store(documents.select("doc_id", simhash(F.col("text"), shingle).alias("print")), "simhash")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    distinct = store(distinct, "simhash-distinct")
    groups = connected_components(close_pairs(distinct, max_bits))
    linked = (
        distinct.join(groups, "node", "left")
        .where("copies > 1 or component is not null")
        .select("print", F.coalesce("component", "node").alias("component"))
    )
    return prints.join(store(linked, "simhash-groups"), "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def keep_one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    Rows that share a ``doc_id`` stay or go together.  All columns are kept.
    """
    groups = near_duplicates(documents, shingle, max_bits)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
