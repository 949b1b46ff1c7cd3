"""Isolate counts and median MICs for any range of years, from stored yearly summaries.

A summary holds, for one year, organism and antibiotic, the number of records, a sketch of the isolates
and a sketch of the MICs.  Sketches of several years merge into that of their union, so an isolate
seen in many years counts once, and no record is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.operators import DEFAULT_SELECTION, Selection
from amrlake.sources.storage import replace_table

# A standard error of 0.8% for isolates, and of a few thousandths of the ranks for MICs.
ISOLATE_SKETCH = 14
MIC_SKETCH = 1000


def store_year_summaries(
    spark: SparkSession, records: DataFrame, root: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Replace the stored summaries of the selected years and return them."""
    summaries = selection.apply(records).groupBy("year_inserted", "organism", "antibiotic").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("genome_id", ISOLATE_SKETCH).alias("isolates"),
        F.count("measurement_value").alias("mics"),
        F.kll_sketch_agg_double("measurement_value", MIC_SKETCH).alias("mic_sketch"),
    )
    return replace_table(spark, summaries, root)


def summarize_ranges(summaries: DataFrame) -> DataFrame:
    """Every range of years from the first to the last stored one, per organism and antibiotic with records in it.

    ``isolates`` and ``median_mic`` are estimates.  Only stored summaries are read: they are shuffled once, and each
    year's sketches are merged into those of the years before, for every first year side by side.
    """
    low, high = summaries.agg(F.min("year_inserted"), F.max("year_inserted")).first()
    years = range(low, high + 1) if low is not None else []
    pairs = summaries.select("organism", "antibiotic").distinct()
    each_year = F.explode(F.array(*map(F.lit, years)).cast("array<int>"))
    grid = pairs.withColumn("last_year", each_year).alias("g")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("organism", "antibiotic")]
    filled = grid.join(summaries.alias("s"), [*same, F.col("last_year") == F.col("year_inserted")], "left")
    until = Window.partitionBy("g.organism", "g.antibiotic").orderBy("last_year")
    ranges = []
    for year in years:
        inside = lambda column: F.when(F.col("last_year") >= year, F.col(column))
        ranges.append(
            F.struct(
                F.lit(year).alias("first_year"),
                F.sum(inside("records")).over(until).alias("records"),
                F.hll_union_agg(inside("isolates")).over(until).alias("isolates"),
                F.sum(inside("mics")).over(until).alias("mics"),
                F.kll_merge_agg_double(F.when(F.col("mics") > 0, inside("mic_sketch"))).over(until).alias("mic_sketch"),
            )
        )
    empty = "array<struct<first_year:int,records:bigint,isolates:binary,mics:bigint,mic_sketch:binary>>"
    merged = filled.select("last_year", "g.organism", "g.antibiotic", F.array(*ranges).cast(empty).alias("ranges"))
    merged = merged.withColumn("r", F.explode("ranges"))
    return merged.where("r.first_year <= last_year and r.records > 0").select(
        "r.first_year",
        "last_year",
        "organism",
        "antibiotic",
        "r.records",
        F.hll_sketch_estimate("r.isolates").alias("isolates"),
        F.when(F.col("r.mics") > 0, F.kll_sketch_get_quantile_double("r.mic_sketch", F.lit(0.5))).alias("median_mic"),
    )
