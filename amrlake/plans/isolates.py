"""Isolate-level analyses: records per isolate, distinct isolates, co-testing, rollups.

Distinct isolate counts are exact (``count_distinct`` over an ``Expand``, with
map-side partial aggregation on (group, isolate), so a reference strain holding
a large share of the rows leaves each task as one row per group).  The
``approx_*`` variants use sketches whose memory is fixed by their accuracy, not
by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR = ("organism", "antibiotic")


def records_per_isolate(records: DataFrame) -> DataFrame:
    """Distribution of records per isolate, with the first isolate (by code point) at each count."""
    per_isolate = (
        records.filter(F.col("genome_id").isNotNull())
        .groupBy("genome_id")
        .agg(F.count(F.lit(1)).alias("records_per_isolate"))
    )
    return per_isolate.groupBy("records_per_isolate").agg(
        F.count(F.lit(1)).alias("isolates"), F.min("genome_id").alias("top_isolate")
    )


def isolates_per_pair(records: DataFrame) -> DataFrame:
    """Per pair: records, distinct isolates, and distinct isolates with a numeric MIC."""
    return (
        records.filter(F.col("genome_id").isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("genome_id").alias("isolates"),
            F.count_distinct(F.when(F.col("measurement_value").isNotNull(), F.col("genome_id"))).alias(
                "isolates_with_mic"
            ),
        )
    )


def approx_distinct_isolates(records: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per pair: exact records and a HyperLogLog estimate of distinct isolates.

    With 2^14 registers the standard error is under 1%.  The sketch lists the values of small
    groups one by one, so their counts are exact or nearly so, and takes little room there.
    """
    return (
        records.filter(F.col("genome_id").isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("genome_id", log2_registers)).cast("double").alias("isolates_approx"),
        )
    )


def approx_top_antibiotics(records: DataFrame, k: int = 10, max_items: int = 10000) -> DataFrame:
    """Per organism, up to ``k`` most tested antibiotics from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per organism and task
    whatever the input size; counts are exact while an organism has fewer
    distinct antibiotics than that.  The sketch skips NULL, so NULL-antibiotic
    rows are counted exactly beside it and ranked with the sketch's items.
    """
    per_org = records.groupBy("organism").agg(
        F.expr(f"approx_top_k(antibiotic, {k}, {max_items})").alias("_top"),
        F.count_if(F.col("antibiotic").isNull()).alias("_nulls"),
    )
    items = per_org.select(
        "organism",
        F.explode(
            F.concat(
                F.transform("_top", lambda x: F.struct(x["item"].alias("antibiotic"), x["count"].alias("n"))),
                F.when(
                    F.col("_nulls") > 0,
                    F.array(F.struct(F.lit(None).cast("string").alias("antibiotic"), F.col("_nulls").alias("n"))),
                ).otherwise(F.array()),
            )
        ).alias("e"),
    ).select("organism", "e.antibiotic", F.col("e.n").cast("long").alias("times_tested_approx"))
    rank = F.row_number().over(
        Window.partitionBy("organism").orderBy(F.desc("times_tested_approx"), F.asc_nulls_last("antibiotic"))
    )
    return items.withColumn("_rank", rank).filter(F.col("_rank") <= k).drop("_rank")


COOCCURRENCE_SCHEMA = T.StructType(
    [
        T.StructField("organism", T.StringType()),
        T.StructField("antibiotic_a", T.StringType()),
        T.StructField("antibiotic_b", T.StringType()),
        T.StructField("isolates", T.LongType()),
    ]
)


def cooccurrence_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair counts of one task's isolates as the Gram matrix of their drug indicators.

    Each input row is one isolate with its distinct drugs.  Per organism the
    batch becomes a 0/1 matrix X (isolates x drugs) and X^T X counts, for every
    drug pair, the isolates tested on both; only the upper triangle (drug a
    sorting before drug b) is emitted.  Output per batch is bounded by the
    number of drug pairs, not by the number of isolates.
    """
    for batch in batches:
        if batch.empty:
            continue
        out = []
        for organism, group in batch.groupby("organism", sort=False):
            pairs = group[["drugs"]].reset_index(drop=True).explode("drugs").dropna()
            if pairs.empty:
                continue
            codes, names = pd.factorize(pairs["drugs"], sort=True)
            rows = pairs.index.to_numpy()
            x = np.zeros((len(group), len(names)), dtype=np.float64)
            x[rows, codes] = 1.0
            gram = x.T @ x
            a, b = np.triu_indices(len(names), k=1)
            counts = gram[a, b].astype(np.int64)
            keep = counts > 0
            if keep.any():
                out.append(
                    pd.DataFrame(
                        {
                            "organism": organism,
                            "antibiotic_a": np.asarray(names)[a[keep]],
                            "antibiotic_b": np.asarray(names)[b[keep]],
                            "isolates": counts[keep],
                        }
                    )
                )
        if out:
            yield pd.concat(out, ignore_index=True)


def drug_cooccurrence(records: DataFrame) -> DataFrame:
    """Per organism and unordered drug pair: isolates tested against both.

    Records are reduced to one row per (organism, isolate) holding its distinct
    drugs (bounded by the drug vocabulary); each task multiplies its isolates'
    indicator matrix, and the per-task pair counts are summed in a final
    aggregation.  No per-isolate pair list is ever materialized.
    """
    drug_sets = (
        records.filter(F.col("genome_id").isNotNull() & F.col("antibiotic").isNotNull())
        .groupBy("organism", "genome_id")
        .agg(F.collect_set("antibiotic").alias("drugs"))
        .select("organism", "drugs")
    )
    return (
        drug_sets.mapInPandas(cooccurrence_counts, COOCCURRENCE_SCHEMA)
        .groupBy("organism", "antibiotic_a", "antibiotic_b")
        .agg(F.sum("isolates").cast("long").alias("isolates"))
    )


def new_isolates_per_year(records: DataFrame) -> DataFrame:
    """Per organism and year: isolates whose first insertion year (within that organism) it is."""
    firsts = (
        records.filter(F.col("genome_id").isNotNull() & F.col("year_inserted").isNotNull())
        .groupBy("organism", "genome_id")
        .agg(F.min("year_inserted").alias("first_year"))
    )
    return firsts.groupBy("organism", "first_year").agg(F.count(F.lit(1)).alias("isolates"))


def publication_counts(records: DataFrame) -> DataFrame:
    """Per cited publication id: records listing it and their distinct isolates."""
    ids = F.array_distinct(F.filter(F.split(F.col("pmid"), ";"), lambda p: p != F.lit("")))
    cited = records.filter(F.col("pmid").isNotNull()).select("genome_id", F.explode(ids).alias("pmid"))
    return cited.groupBy("pmid").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("genome_id").alias("isolates")
    )


def coverage_rollup(records: DataFrame) -> DataFrame:
    """Records and isolates at four levels: pair-year, pair, organism and overall.

    Records are first reduced to one row per (organism, antibiotic, year,
    isolate) with its count, so the rollup's four grouping sets (and the
    distinct count's expansion) multiply that reduced set, not the records.
    ``level`` counts the rolled-up columns, so a rolled-up NULL is told apart
    from a NULL antibiotic or year.
    """
    base = records.groupBy("organism", "antibiotic", "year_inserted", "genome_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    rolled = base.rollup("organism", "antibiotic", "year_inserted").agg(
        F.sum("n").cast("long").alias("records"),
        F.count_distinct("genome_id").alias("isolates"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return rolled.select(
        level.cast("int").alias("level"), "organism", "antibiotic", "year_inserted", "records", "isolates"
    )
