"""The six batch reports over the record table.

Each is one aggregation with map-side partial aggregation, so the shuffle
carries at most one row per group per task, however skewed the groups are.
MIC statistics summarize reported numbers: signs (``>``, ``<=``) and units are
not applied, and no susceptibility call is made.

With ``by``, every report is made for each value of these columns, for example for each day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake.functions import round_half_away
from amrlake.operators import filter_panel, min_support, top_k, top_n_per_group

# File names of the exported reports, in run order.
REPORT_NAMES = (
    "q1_records_by_organism",
    "q2_top_antibiotics_per_organism",
    "q3_organism_antibiotic_mic_summary",
    "q4_records_by_year_organism",
    "q5_typing_methods",
    "q6_key_clinical_pairs_mic",
)


def organism_summary(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per organism: records, distinct antibiotics and distinct isolates; busiest first."""
    return (
        records.groupBy(*by, "organism")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_distinct("antibiotic").alias("antibiotics_tested"),
            F.count_distinct("genome_id").alias("unique_isolates"),
        )
        .orderBy(*by, F.desc("total_records"), F.asc("organism"))
    )


def top_antibiotics_per_organism(records: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Each organism's ``n`` most tested antibiotics (NULL antibiotic is a group).

    Ties at the cut go to the antibiotic that sorts first, NULL last.  Organisms
    come in :func:`organism_summary` order, computed by a window sum over the same
    partition as the ranking, so the plan has one shuffle for the counts and one
    for the window.
    """
    counts = records.groupBy(*by, "organism", "antibiotic").agg(F.count(F.lit(1)).alias("times_tested"))
    by_org = Window.partitionBy(*by, "organism")
    ranked = top_n_per_group(
        counts.withColumn("_org_total", F.sum("times_tested").over(by_org)),
        [*by, "organism"],
        [F.desc("times_tested"), F.asc_nulls_last("antibiotic")],
        n,
    )
    return ranked.orderBy(
        *by, F.desc("_org_total"), F.asc("organism"), F.desc("times_tested"), F.asc_nulls_last("antibiotic")
    ).select(*by, "organism", "antibiotic", "times_tested")


def top_pair_mic_summary(records: DataFrame, min_n: int = 50, k: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """MIC count, mean and median for the ``k`` most tested pairs with at least ``min_n`` values.

    ``has_mic_value`` equals ``times_tested`` because only rows with a value are
    considered; the column is kept for the report's layout.
    """
    agg = (
        records.filter(F.col("measurement_value").isNotNull())
        .groupBy(*by, "organism", "antibiotic")
        .agg(
            F.count(F.lit(1)).alias("times_tested"),
            F.count("measurement_value").alias("has_mic_value"),
            round_half_away(F.round(F.avg("measurement_value"), 9)).alias("mean_mic"),
            round_half_away(F.median("measurement_value")).alias("median_mic"),
        )
    )
    enough = min_support(agg, "times_tested", min_n)
    order = [F.desc("times_tested"), F.asc_nulls_last("organism"), F.asc_nulls_last("antibiotic")]
    if by:
        return top_n_per_group(enough, by, order, k).orderBy(*by, *order).select(agg.columns)
    return top_k(enough, order, k)


def yearly_coverage(records: DataFrame, lo: int = 2010, hi: int = 2026, by: Sequence[str] = ()) -> DataFrame:
    """Records per insertion year and organism within ``lo``-``hi``; empty years are not filled."""
    return (
        records.filter(F.col("year_inserted").between(F.lit(lo), F.lit(hi)))
        .groupBy(*by, "year_inserted", "organism")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(*by, F.asc("year_inserted"), F.desc("records"), F.asc("organism"))
    )


def typing_method_breakdown(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per laboratory typing method (exact text): records and organisms covered."""
    return (
        records.filter(F.col("laboratory_typing_method").isNotNull())
        .groupBy(*by, "laboratory_typing_method")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("organism").alias("organisms_covered"))
        .orderBy(*by, F.desc("n"), F.asc("laboratory_typing_method"))
    )


def key_pair_mic_summary(
    records: DataFrame, drug_panels: DataFrame, panel: str = "report", min_n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """MIC min, median, max and mean for the panel's pairs with at least ``min_n`` values."""
    with_value = records.filter(F.col("measurement_value").isNotNull())
    agg = (
        filter_panel(with_value, drug_panels, panel)
        .groupBy(*by, "organism", "antibiotic")
        .agg(
            F.count(F.lit(1)).alias("n"),
            round_half_away(F.min("measurement_value")).alias("mic_min"),
            round_half_away(F.median("measurement_value")).alias("mic_median"),
            round_half_away(F.max("measurement_value")).alias("mic_max"),
            round_half_away(F.round(F.avg("measurement_value"), 9)).alias("mic_mean"),
        )
    )
    return min_support(agg, "n", min_n).orderBy(*by, "organism", "antibiotic")


def all_reports(records: DataFrame, drug_panels: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The six reports by export name."""
    return {
        "q1_records_by_organism": organism_summary(records, by=by),
        "q2_top_antibiotics_per_organism": top_antibiotics_per_organism(records, by=by),
        "q3_organism_antibiotic_mic_summary": top_pair_mic_summary(records, by=by),
        "q4_records_by_year_organism": yearly_coverage(records, by=by),
        "q5_typing_methods": typing_method_breakdown(records, by=by),
        "q6_key_clinical_pairs_mic": key_pair_mic_summary(records, drug_panels, by=by),
    }
