"""Surveillance questions: resistance trends, regional differences and possible outbreaks.

All of them count an isolate once, however often it was tested, so that reference strains do not
dominate.  MICs are compared as reported; signs and units are not applied.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrlake.operators import DEFAULT_SELECTION, Selection
from amrlake.operators.graph import connected_components, first_reachable
from amrlake.plans.mic import isolate_mic_profile
from amrlake.sources.storage import store


def yearly_dilutions(records: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """For each isolate and year it was reported in, the base-2 logarithm of its median MIC, ``dilution``.

    Values of 0 or less have no logarithm and are left out.
    """
    tested = selection.apply(records).where("genome_id is not null and antibiotic is not null and measurement_value > 0")
    return tested.groupBy("organism", "antibiotic", "year_inserted", "genome_id").agg(
        F.log2(F.median("measurement_value")).alias("dilution")
    )


def mic_trend(records: DataFrame, selection: Selection = DEFAULT_SELECTION, min_points: int = 10) -> DataFrame:
    """How fast MICs rise or fall per organism and antibiotic, in doubling dilutions a year.

    The slope is that of the least-squares line through the :func:`yearly_dilutions`.  Pairs need
    ``min_points`` of them and two different years.
    """
    return (
        yearly_dilutions(records, selection)
        .groupBy("organism", "antibiotic")
        .agg(
            F.count("*").alias("points"),
            F.min("year_inserted").alias("first_year"),
            F.max("year_inserted").alias("last_year"),
            F.round(F.regr_slope("dilution", "year_inserted"), 6).alias("dilutions_per_year"),
        )
        .where((F.col("points") >= min_points) & (F.col("first_year") < F.col("last_year")))
    )


def region_mic_comparison(
    records: DataFrame, dimension: DataFrame, regions: DataFrame, min_isolates: int = 10
) -> DataFrame:
    """Median MIC of the isolates inside each region and of those in the rest of the world.

    One row per region, organism and antibiotic with ``min_isolates`` isolates on both sides.
    Isolates are counted per country and MIC first; only those counts are repeated for each region.
    Isolates without a country are left out, and other spellings of a country are outside.
    """
    located = dimension.where("isolation_country <> ''").select("genome_id", "isolation_country")
    counts = (
        isolate_mic_profile(records)
        .join(located, "genome_id")
        .select("organism", "isolation_country", F.explode("mics").alias("antibiotic", "mic"))
        .groupBy("organism", "antibiotic", "isolation_country", "mic")
        .agg(F.count("*").alias("n"))
    )
    names = [row["region"] for row in regions.select("region").distinct().collect()]  # a short configured list
    homes = regions.groupBy(F.col("country").alias("isolation_country")).agg(F.collect_set("region").alias("homes"))
    each_region = F.array(*map(F.lit, names)).cast("array<string>")
    compared = counts.join(homes, "isolation_country", "left").withColumn("region", F.explode(each_region))
    inside = F.coalesce(F.array_contains("homes", F.col("region")), F.lit(False))
    sides = {"inside": F.when(inside, F.col("n")).otherwise(0), "outside": F.when(inside, 0).otherwise(F.col("n"))}
    measures = [
        measure
        for side, n in sides.items()
        for measure in (
            F.sum(n).alias(f"isolates_{side}"),
            F.percentile("mic", 0.5, n).alias(f"median_{side}"),
        )
    ]
    enough = F.least("isolates_inside", "isolates_outside") >= min_isolates
    return compared.groupBy("region", "organism", "antibiotic").agg(*measures).where(enough)


OUTBREAK_DAYS = 30
SHARED_DRUGS = 3
ONE_DILUTION = 2.1  # a doubling; steps such as 0.06 and 0.125 are rounded
BLOCK_ISOLATES = 1000


def possible_outbreaks(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Isolates that are linked to others, with the smallest ``genome_id`` and the size of their group.

    Two isolates are linked when organism and country are equal, they were collected at most
    ``OUTBREAK_DAYS`` apart, they share ``SHARED_DRUGS`` antibiotics or more, and the MICs of all shared ones
    are within one doubling dilution.  Links chain.  Isolates without a country or a full
    collection date are left out, as are MICs of 0 or less.

    Isolates with equal profiles, place and date stand for each other.  The others meet in windows of
    time; a crowded window is compared block by block over many tasks, and each block returns
    a few links that connect what belongs together instead of all pairs.
    """
    day = F.substring("collection_date", 1, 10)
    collected = F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd"))
    located = dimension.where("isolation_country <> ''").select(
        "genome_id", "isolation_country", collected.alias("collected")
    )
    positive = F.filter(F.map_entries("mics"), lambda m: m["value"] > 0)
    isolates = (
        isolate_mic_profile(records)
        .select("genome_id", "organism", F.array_sort(positive).alias("mics"))
        .where(F.size("mics") >= SHARED_DRUGS)
        .join(located.where("collected is not null"), "genome_id")
    )
    isolates = store(isolates, "outbreak-isolates")
    alike = ["organism", "isolation_country", "collected", "mics"]
    profiles = store(isolates.groupBy(*alike).agg(F.min("genome_id").alias("node"), F.count("*").alias("copies")), "outbreak-profiles")
    groups = connected_components(_outbreak_links(profiles))
    grouped = (
        profiles.join(groups, "node", "left")
        .where("copies > 1 or component is not null")
        .withColumn("group_id", F.coalesce("component", "node"))
    )
    sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("isolates"))
    return (
        isolates.join(grouped.select(*alike, "group_id"), alike)
        .join(sizes, "group_id")
        .select("genome_id", "group_id", "isolates", "organism", "isolation_country", "collected")
    )


def _outbreak_links(profiles: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all profiles which belong together."""
    # Two windows for each profile: whatever is near in time shares one of them.
    day = F.unix_date("collected")
    window = F.floor(day / OUTBREAK_DAYS)
    placed = profiles.select(
        "organism", "isolation_country", "node", "mics", day.alias("day"), F.explode(F.array(window, window + 1)).alias("window")
    )
    place = ["organism", "isolation_country", "window"]
    crowded = placed.groupBy(*place).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ISOLATES).cast("int")
    dealt = (
        placed.join(crowded, place)
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*place, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "mics", "day")
    )
    return dealt.groupBy(*place, "i", "j").applyInPandas(_link_block, "a string, b string")


def _link_block(isolates: pd.DataFrame) -> pd.DataFrame:
    isolates = isolates.sort_values("node", ignore_index=True)
    near = matching_profiles([{m["key"]: m["value"] for m in mics} for mics in isolates["mics"]])
    days, nodes = isolates["day"].to_numpy(), isolates["node"].to_numpy()
    first = first_reachable(near & (np.abs(days[:, None] - days[None, :]) <= OUTBREAK_DAYS))
    linked = first != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[first[linked]], "b": nodes[linked]})


def matching_profiles(profiles: list[dict[str, float]]) -> np.ndarray:
    """For each pair of profiles (antibiotic to MIC), whether enough antibiotics are shared and all of them agree."""
    levels = sorted({level for profile in profiles for level in profile.items()})
    number = {level: i for i, level in enumerate(levels)}
    has = np.zeros((len(profiles), len(levels)), dtype=np.float32)
    for i, profile in enumerate(profiles):
        has[i, [number[level] for level in profile.items()]] = 1
    drug = np.unique([d for d, _ in levels], return_inverse=True)[1]
    mic = np.array([m for _, m in levels])
    same_drug = drug[:, None] == drug[None, :]
    agree = same_drug & (np.maximum.outer(mic, mic) <= ONE_DILUTION * np.minimum.outer(mic, mic))
    shared, agreeing = (has @ pairs.astype(np.float32) @ has.T for pairs in (same_drug, agree))
    return (shared >= SHARED_DRUGS) & (shared == agreeing)
