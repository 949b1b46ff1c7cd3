"""Generic operators shared by the reports, panels and checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The default year window of every dashboard panel.
DEFAULT_YEARS = (2000, 2026)


@dataclass(frozen=True)
class Selection:
    """The dashboard selection: a set of organisms and an inclusive year range.

    ``organisms=None`` means every organism.  The default range 2000-2026 selects
    exactly the years between the smallest and largest insertion year inside
    2000-2026, which is the slider's default, without computing those bounds.
    NULL years are never selected.  An empty organism list selects nothing.
    """

    organisms: tuple[str, ...] | None = None
    years: tuple[int, int] = DEFAULT_YEARS

    def condition(self) -> Column:
        lo, hi = self.years
        cond = F.col("year_inserted").between(F.lit(lo), F.lit(hi))
        if self.organisms is not None:
            if len(self.organisms) == 0:
                return F.lit(False)
            cond = cond & F.col("organism").isin(list(self.organisms))
        return cond

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition())


DEFAULT_SELECTION = Selection()


def require_present(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with NULL in any named column; an empty string counts as present."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def filter_panel(df: DataFrame, drug_panels: DataFrame, panel: str) -> DataFrame:
    """Keep rows whose (organism, antibiotic) equals, as exact text, a pair of ``panel``.

    A left-semi join against the panel's pairs, which Spark broadcasts by their stored size, so
    the record side is not shuffled for it.
    """
    pairs = drug_panels.filter(F.col("panel") == F.lit(panel)).select("organism", "antibiotic")
    return df.join(pairs, ["organism", "antibiotic"], "left_semi")


def min_support(agg: DataFrame, count_col: str, n: int) -> DataFrame:
    """Keep aggregated groups with at least ``n`` rows."""
    return agg.filter(F.col(count_col) >= F.lit(n))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "_rank"
) -> DataFrame:
    """At most ``n`` rows per group in ``order``; the rank column is kept for sorting.

    Meant for already aggregated input (one row per group member), so each
    window partition holds one group's members only.  Catalyst adds a
    per-partition ``WindowGroupLimit`` before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(n))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` rows; planned as ``TakeOrderedAndProject`` (per-task top-k, then merge)."""
    return df.orderBy(*order).limit(k)


def latest_by(df: DataFrame, key: str | Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the row with the greatest ``order``.

    Rows tied on ``order`` within a key must be identical copies.  Each column
    is its own ``max_by``, so columns a query does not use are pruned from the
    aggregation and from the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.max_by(F.col(c), order).alias(c) for c in cols if c not in keys])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Absent columns become typed NULLs, extra columns are dropped, order is fixed."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ordered_concat(items: Column, render, sep: str) -> Column:
    """Join a group's collected structs into one text, in the structs' natural order.

    ``items`` is an array of structs from ``collect_list`` over a bounded group
    (sort keys first in each struct); ``render`` maps one struct to its text.
    """
    return F.array_join(F.transform(F.array_sort(items), render), sep)


def pivot_matrix(df: DataFrame, index: str, columns: str, value: str) -> DataFrame:
    """Long to wide over the observed column keys, in ascending order; absent cells are NULL.

    Spark collects the distinct column keys (a bounded list: one per panel drug)
    and plans a single aggregation.
    """
    return df.groupBy(index).pivot(columns).agg(F.first(value)).orderBy(index)
