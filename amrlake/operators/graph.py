"""Connected components of a link table, by repeated joins on small rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrlake.sources.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` between ids, each linked ``node`` and the smallest ``component`` id it can reach.

    Every round points the larger neighbours of each node, then its smaller ones, at the
    smallest node seen (alternating stars).  The number of links never grows, and the rounds
    needed grow with the logarithm of the component size.  A link of a node to itself, or
    with a NULL end, connects nothing and is ignored.

    The centre of a large group has very many links.  What each round joins them to is stored first, so
    that Spark can split the centre's links over several tasks.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = store(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _point_smaller(_point_larger(edges)).distinct()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _point_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(store(least, "least-neighbours"), "a").where("b > a")
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of those neighbours."""
    least = store(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b")))


def first_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach, itself included."""
    near = near | np.eye(len(near), dtype=bool)
    first, before = near.argmax(axis=1), None
    while before is None or (first != before).any():
        before, first = first, np.where(near, first[None, :], len(near)).min(axis=1)
    return first
