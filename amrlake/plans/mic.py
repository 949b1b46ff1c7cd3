"""MIC statistics: distributions, MIC50/MIC90, medians by year, method and isolate.

Exact medians use Spark's ``percentile``, whose buffer is a map from distinct
value to count: MICs take a few dozen distinct values, so even a group holding a
third of all rows stays small, and the buffer merges map-side before the
shuffle.  MIC50/MIC90 are computed from per-value counts with integer
arithmetic, so there is no floating-point rank error.  Signs and units are not
applied to the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake.functions import lenient_double, lenient_long, percent_of, round_half_away
from amrlake.plans.records import COMPUTATIONAL_EVIDENCE, LAB_EVIDENCE, label_organisms, latest_versions

PAIR = ("organism", "antibiotic")


def _with_value(records: DataFrame) -> DataFrame:
    return records.filter(F.col("measurement_value").isNotNull())


def value_counts(records: DataFrame, keys=PAIR) -> DataFrame:
    """Rows per group and reported value (equal doubles are one value)."""
    return (
        _with_value(records)
        .groupBy(*keys, "measurement_value")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def mic_distribution(records: DataFrame) -> DataFrame:
    """Per pair and value: records and their share of the pair's valued records."""
    counts = value_counts(records)
    pair_total = F.sum("records").over(Window.partitionBy(*PAIR))
    return counts.withColumn("share", F.col("records") / pair_total)


def mic50_mic90(records: DataFrame) -> DataFrame:
    """Per pair: n, and the smallest values with at least 50% and 90% of values at or below.

    Per-value counts are accumulated in value order within each pair (one row
    per distinct value, so each window partition is tiny); the thresholds are
    compared as integers (``2 * cum >= n``, ``10 * cum >= 9 * n``).
    """
    counts = value_counts(records)
    by_pair = Window.partitionBy(*PAIR)
    ordered = by_pair.orderBy("measurement_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("records").over(ordered)).withColumn(
        "_n", F.sum("records").over(by_pair)
    )
    return cum.groupBy(*PAIR).agg(
        F.first("_n").cast("long").alias("n"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col("measurement_value"))).alias("mic50"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_n") * 9, F.col("measurement_value"))).alias("mic90"),
    )


def _median_by(records: DataFrame, keys) -> DataFrame:
    return (
        _with_value(records)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            round_half_away(F.median("measurement_value")).alias("median_mic"),
        )
    )


def yearly_median_mic(records: DataFrame) -> DataFrame:
    """Median MIC per pair and insertion year; no minimum count, years not filled."""
    return _median_by(records.filter(F.col("year_inserted").isNotNull()), [*PAIR, "year_inserted"])


def method_mic_comparison(records: DataFrame) -> DataFrame:
    """Median MIC per pair and laboratory typing method."""
    return _median_by(
        records.filter(F.col("laboratory_typing_method").isNotNull()),
        [*PAIR, "laboratory_typing_method"],
    )


def measurement_qualifiers(records: DataFrame) -> DataFrame:
    """Per pair, sign and unit (NULL a group in each): records and records with a value."""
    return records.groupBy(*PAIR, "measurement_sign", "measurement_unit").agg(
        F.count(F.lit(1)).alias("records"), F.count("measurement_value").alias("with_value")
    )


def isolate_mic_profile(records: DataFrame) -> DataFrame:
    """One row per isolate: its label, number of drugs and a map drug -> median MIC.

    First a median per (isolate, drug), partially aggregated map-side so a
    reference strain with many repeats collapses early; then one row per
    isolate whose map has at most one entry per distinct antibiotic.
    """
    per_drug = (
        _with_value(records)
        .filter(F.col("genome_id").isNotNull() & F.col("antibiotic").isNotNull())
        .groupBy("genome_id", "antibiotic")
        .agg(F.median("measurement_value").alias("mic"), F.min("organism").alias("organism"))
    )
    return per_drug.groupBy("genome_id").agg(
        F.min("organism").alias("organism"),
        F.count(F.lit(1)).alias("drugs"),
        F.map_from_entries(F.collect_list(F.struct("antibiotic", "mic"))).alias("mics"),
    )


def isolate_panel_completeness(records: DataFrame, drug_panels: DataFrame, panel: str = "report") -> DataFrame:
    """Per isolate and organism with panel drugs: panel size, drugs measured, completeness."""
    pairs = drug_panels.filter(F.col("panel") == F.lit(panel)).select(*PAIR).distinct()
    sizes = pairs.groupBy("organism").agg(F.count(F.lit(1)).alias("panel_drugs"))
    with_key = records.filter(F.col("genome_id").isNotNull())
    isolates = with_key.select("genome_id", "organism").distinct().join(sizes, "organism", "inner")
    tested = (
        _with_value(with_key)
        .join(pairs, list(PAIR), "left_semi")
        .groupBy("genome_id", "organism")
        .agg(F.count_distinct("antibiotic").alias("tested"))
    )
    return (
        isolates.join(tested, ["genome_id", "organism"], "left")
        .select(
            "genome_id",
            "organism",
            "panel_drugs",
            F.coalesce(F.col("tested"), F.lit(0)).alias("tested"),
        )
        .withColumn("complete", F.col("tested") == F.col("panel_drugs"))
    )


def computational_vs_lab_agreement(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """How often predicted MICs fall within one doubling dilution of the measured MIC.

    Both kinds come from each record id's latest version.  Per (isolate, drug)
    the measured and predicted MICs are the medians of each kind (positive
    values only); a pair agrees when the larger is at most twice the smaller.
    """
    latest = latest_versions(raw).select(
        "genome_id",
        "antibiotic",
        "evidence",
        lenient_long("taxon_id").alias("taxon_id"),
        lenient_double("measurement_value").alias("value"),
    )
    typed = label_organisms(latest, pathogens)
    lab = F.col("evidence") == F.lit(LAB_EVIDENCE)
    comp = F.col("evidence") == F.lit(COMPUTATIONAL_EVIDENCE)
    usable = typed.filter(
        (F.col("value") > 0)
        & F.col("genome_id").isNotNull()
        & F.col("antibiotic").isNotNull()
        & (lab | comp)
    )
    per_pair = usable.groupBy("genome_id", "antibiotic").agg(
        F.median(F.when(lab, F.col("value"))).alias("lab_mic"),
        F.median(F.when(comp, F.col("value"))).alias("predicted_mic"),
        F.min(F.when(lab, F.col("organism"))).alias("organism"),
    )
    both = per_pair.filter(F.col("lab_mic").isNotNull() & F.col("predicted_mic").isNotNull())
    agree = F.greatest("lab_mic", "predicted_mic") <= F.least("lab_mic", "predicted_mic") * 2
    return (
        both.groupBy("organism", "antibiotic")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(agree).alias("within_one"))
        .withColumn("pct_within_one", percent_of("within_one", "pairs"))
    )


def approx_mic_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pair: n and approximate p50 / p90 from a Greenwald-Khanna summary.

    ``percentile_approx`` returns a reported value whose rank is within
    ``n / accuracy`` of the exact rank; its summary is bounded by the accuracy,
    not by the group size, and merges map-side.
    """
    return (
        _with_value(records)
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("measurement_value", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(*PAIR, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
