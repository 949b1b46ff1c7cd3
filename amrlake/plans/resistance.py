"""Resistance models: typical MICs from censored results, years of sudden change, and multidrug patterns.

Spark counts the records down to small summaries first: ranges of MICs per organism and antibiotic,
sums per year, and sets of drugs per organism.  Only these summaries reach the numpy code, one
organism-antibiotic pair (or organism and drug) at a time, so its work does not grow with the records.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.plans.mic import isolate_mic_profile
from amrlake.plans.surveillance import ONE_DILUTION, yearly_dilutions
from amrlake.sources.storage import store

PAIR = ("organism", "antibiotic")

# Censored MICs --------------------------------------------------------------------------

_upper_tail = np.vectorize(lambda x: 0.5 * math.erfc(x / math.sqrt(2)), otypes=[float])


def _density(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * np.where(np.isfinite(x), x, 0) ** 2) / math.sqrt(2 * math.pi) * np.isfinite(x)


def _likelihood(point: np.ndarray, low: np.ndarray, high: np.ndarray, n: np.ndarray):
    """Log-likelihood of ranges under a normal distribution, with its gradient and curvature.

    ``point`` is (1/s, m/s): in these terms the log-likelihood is concave and has a single maximum.
    """
    a, b = point[0] * low - point[1], point[0] * high - point[1]
    flip = a > 0  # the upper tail keeps its precision far from the mean
    share = np.where(flip, _upper_tail(a) - _upper_tail(b), _upper_tail(-b) - _upper_tail(-a))
    if point[0] <= 0 or (share <= 0).any():
        return -np.inf, None, None
    da, db = _density(a), _density(b)
    low, high, a, b = (np.where(np.isfinite(x), x, 0) for x in (low, high, a, b))
    first = np.array([high * db - low * da, da - db]) / share
    cross = high * b * db - low * a * da
    second = np.array([[low**2 * a * da - high**2 * b * db, cross], [cross, a * da - b * db]]) / share
    curve = (n * (second - first[:, None] * first[None, :])).sum(axis=2)
    return float(n @ np.log(share)), first @ n, curve


def fit_normal(low: np.ndarray, high: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Mean and standard deviation under which ``n`` values in the ranges ``low`` to ``high`` are most likely."""
    middle = np.where(np.isfinite(low), np.where(np.isfinite(high), (low + high) / 2, low), high)
    mean = np.average(middle, weights=n)
    spread = 1 + 2 * math.sqrt(np.average((middle - mean) ** 2, weights=n))
    point = np.array([1 / spread, mean / spread])
    value, slope, curve = _likelihood(point, low, high, n)
    for _ in range(200):
        step, size = np.linalg.solve(curve, -slope), 1.0
        while (found := _likelihood(point + size * step, low, high, n))[0] < value and size > 1e-12:
            size /= 2
        if size <= 1e-12:
            break
        point, (value, slope, curve) = point + size * step, found
        if np.abs(step).max() < 1e-12:
            break
    return float(point[1] / point[0]), float(1 / point[0])


def censored_mic_summary(records: DataFrame, min_records: int = 10, min_range: float = 4.0) -> DataFrame:
    """The typical MIC per organism and antibiotic, taking signs into account.

    A result stands for a range, as tested concentrations double: ``<=4`` for anything up to 4, ``<4`` up to 2,
    ``>4`` above 4, ``>=4`` above 2, and a plain 4 for 2 to 4.  The logarithms of true MICs are taken as normally
    distributed; ``typical_mic`` is 2 to the power of the most likely mean, ``spread`` the standard deviation in
    doubling dilutions.  Pairs need ``min_records`` results, and uncensored ones that differ by a factor of
    ``min_range``; without these the best fit is not unique.
    """
    sign, v = F.coalesce("measurement_sign", F.lit("=")), F.log2("measurement_value")
    none = F.lit(None).cast("double")
    ranges = {"<=": (none, v), "<": (none, v - 1), ">": (v, none), ">=": (v - 1, none)}
    censored = sign.isin(*ranges)
    low, high = v - 1, v
    for text, (a, b) in ranges.items():
        low, high = F.when(sign == text, a).otherwise(low), F.when(sign == text, b).otherwise(high)
    positive = F.col("antibiotic").isNotNull() & (F.col("measurement_value") > 0)
    finite = F.col("measurement_value") < F.lit(float("inf"))
    counted = (
        records.where(positive & finite)
        .groupBy(*PAIR, low.alias("low"), high.alias("high"), censored.alias("censored"))
        .agg(F.count("*").alias("n"), F.min("measurement_value").alias("least"), F.max("measurement_value").alias("most"))
    )

    def summarize(group: pd.DataFrame) -> pd.DataFrame:
        measured = group[~group["censored"]]
        columns = [*PAIR, "records", "censored", "typical_mic", "spread"]
        if group["n"].sum() < min_records or not measured["most"].max() >= min_range * measured["least"].min():
            return pd.DataFrame(columns=columns)
        group = group.sort_values(["low", "high"])
        low, high = group["low"].fillna(-np.inf).to_numpy(float), group["high"].fillna(np.inf).to_numpy(float)
        mean, spread = fit_normal(low, high, group["n"].to_numpy(float))
        hidden = group["n"][group["censored"]].sum()
        return pd.DataFrame([[*group[list(PAIR)].iloc[0], group["n"].sum(), hidden, 2**mean, spread]], columns=columns)

    return counted.groupBy(*PAIR).applyInPandas(
        summarize, "organism string, antibiotic string, records long, censored long, typical_mic double, spread double"
    )


# Years of sudden change --------------------------------------------------------------------


def best_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, min_points: int = 10) -> list[int]:
    """Where to cut a series of years into periods of a constant level: the first year of each period.

    Years come as their number of points, the sum of these and the sum of their squares.  The division
    with the smallest ``N ln(max(S/N, 0.0001)) + 2 k ln(N)`` wins, for k periods, N points and S
    squared differences from the period means.  On ties it is the one with fewer periods, then the one whose
    first differing period starts earlier.
    """
    years, points = len(n), int(n.sum())
    count, sums, power = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    cost = np.full((years + 1, years + 1), np.inf)
    for i in range(years):
        for j in range(i + 1, years + 1):
            if count[j] - count[i] >= min_points:
                cost[i, j] = max(0.0, power[j] - power[i] - (sums[j] - sums[i]) ** 2 / (count[j] - count[i]))
    # rest[k][i]: the least cost of dividing the years from i on into k periods.
    rest = [np.where(np.arange(years + 1) == years, 0.0, np.inf)]
    best, chosen = np.inf, []
    for k in range(1, points // min_points + 1):
        rest.append((cost + rest[-1][None, :]).min(axis=1))
        if not np.isfinite(rest[k][0]):
            continue
        allowed = max(rest[k][0], points * 1e-4)
        value = points * math.log(allowed / points) + 2 * k * math.log(points)
        if value < best - 1e-9:
            best, chosen, start, spent = value, [0], 0, 0.0
            for left in range(k - 1, 0, -1):
                ends = np.flatnonzero(spent + cost[start] + rest[left] <= allowed * (1 + 1e-12) + 1e-12)
                spent, start = spent + cost[start, ends[0]], int(ends[0])
                chosen.append(start)
    return chosen


def mic_shift_years(records: DataFrame, min_points: int = 10) -> DataFrame:
    """The periods between which an organism-antibiotic pair's MICs jumped to another level.

    Each isolate counts once a year, as in :func:`~amrlake.plans.surveillance.mic_trend`.  A pair whose level never
    jumps has one row.  ``jump`` is the change from the period before in doubling dilutions.
    """
    by_year = (
        yearly_dilutions(records)
        .groupBy(*PAIR, "year_inserted")
        .agg(F.count("*").alias("n"), F.sum("dilution").alias("total"), F.sum(F.col("dilution") ** 2).alias("squares"))
    )

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("year_inserted")
        n, total, squares = (group[c].to_numpy(float) for c in ("n", "total", "squares"))
        starts = best_periods(n, total, squares, min_points)
        rows, before = [], None
        for start, end in zip(starts, [*starts[1:], len(group)]):
            years, points = group["year_inserted"].iloc[start:end], n[start:end].sum()
            mean = total[start:end].sum() / points
            jump = None if before is None else mean - before
            rows.append([*group[list(PAIR)].iloc[0], years.iloc[0], years.iloc[-1], int(points), 2**mean, jump])
            before = mean
        return pd.DataFrame(rows, columns=[*PAIR, "first_year", "last_year", "points", "typical_mic", "jump"])

    return by_year.groupBy(*PAIR).applyInPandas(
        divide,
        "organism string, antibiotic string, first_year int, last_year int, points long, typical_mic double, jump double",
    )


# Multidrug patterns ------------------------------------------------------------------------


def closed_sets(raised: np.ndarray, weight: np.ndarray, first: int, least: float) -> Iterator[np.ndarray]:
    """Sets of columns that start with ``first`` and hold in rows of a total weight of ``least`` or more.

    Each set is closed: no further column holds in all of its rows.  A set is reached from exactly one
    smaller one, so nothing is visited twice and nothing has to be remembered.
    """

    def extend(rows: np.ndarray, inside: np.ndarray, last: int) -> Iterator[np.ndarray]:
        yield inside
        for column in range(last + 1, raised.shape[1]):
            if not inside[column]:
                chosen = rows[raised[rows, column]]
                if len(chosen) and weight[chosen].sum() >= least:
                    closure = raised[chosen].all(axis=0)
                    if (closure[:column] == inside[:column]).all():
                        yield from extend(chosen, closure, column)

    rows = np.flatnonzero(raised[:, first])
    if len(rows) and weight[rows].sum() >= least:
        closure = raised[rows].all(axis=0)
        if not closure[:first].any():
            yield from extend(rows, closure, first)


def multidrug_patterns(records: DataFrame, min_isolates: int = 3, min_percent: int = 1) -> DataFrame:
    """Sets of two or more antibiotics to which the same isolates of an organism have raised MICs.

    A MIC is raised when it is more than one doubling dilution above the organism's median for the drug.
    ``isolates`` have raised MICs for the whole set, ``tested`` have a MIC for each drug in it.  A set is left out
    when a further drug is raised in all of its isolates, as the larger set says more.

    Isolates with the same results stand for each other, and each drug's sets are searched in a task of
    their own: those in which it comes first by name.
    """
    profiles = store(isolate_mic_profile(records).select("genome_id", "organism", "mics"), "mic-profiles")
    mics = profiles.select("genome_id", "organism", F.explode("mics").alias("antibiotic", "mic"))
    typical = mics.groupBy(*PAIR).agg(F.median("mic").alias("typical"))
    result = F.struct("antibiotic", (F.col("mic") > ONE_DILUTION * F.col("typical")).alias("raised"))
    isolates = mics.join(store(typical, "typical-mics"), list(PAIR)).groupBy("genome_id", "organism")
    alike = isolates.agg(F.array_sort(F.collect_list(result)).alias("results")).groupBy("organism", "results")
    total = profiles.groupBy("organism").agg(F.count("*").alias("all_isolates"))
    least = F.greatest(F.lit(float(min_isolates)), F.col("all_isolates") * min_percent / 100)
    patterns = store(alike.agg(F.count("*").alias("n")), "drug-results")
    listed = patterns.select("organism", F.explode("results.antibiotic").alias("drug")).groupBy("organism")
    drugs = store(listed.agg(F.array_sort(F.collect_set("drug")).alias("drugs")), "tested-drugs")
    dealt = patterns.where(F.exists("results", lambda r: r["raised"])).select("organism", F.explode("results").alias("r"))
    firsts = dealt.where("r.raised").select("organism", F.col("r.antibiotic").alias("first")).distinct()

    # A character per drug of the organism: far smaller in a task's memory than lists of names.
    def outcome(drug: Column) -> Column:
        raised = F.exists("results", lambda r: (r["antibiotic"] == drug) & r["raised"])
        return F.when(raised, "2").when(F.array_contains("results.antibiotic", drug), "1").otherwise("0")

    by_first = (
        patterns.join(drugs, "organism")
        .withColumn("outcomes", F.array_join(F.transform("drugs", outcome), ""))
        .select("organism", "drugs", "outcomes", "n", F.explode("results.antibiotic").alias("first"))
        .join(firsts, ["organism", "first"])
        .join(total.select("organism", least.alias("least")), "organism")
        .select("organism", (F.array_position("drugs", F.col("first")) - 1).alias("place"), "outcomes", "n", "least")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        outcomes = np.frombuffer("".join(group["outcomes"]).encode(), dtype="S1").reshape(len(group), -1)
        tested, raised = outcomes != b"0", outcomes == b"2"
        weight, found = group["n"].to_numpy(), []
        for inside in closed_sets(raised, weight, group["place"].iloc[0], group["least"].iloc[0]):
            if inside.sum() > 1:
                counts = (weight[rows[:, inside].all(axis=1)].sum() for rows in (raised, tested))
                found.append([group["organism"].iloc[0], np.flatnonzero(inside), *counts])
        return pd.DataFrame(found, columns=["organism", "places", "isolates", "tested"])

    sets = by_first.groupBy("organism", "place").applyInPandas(
        search, "organism string, places array<int>, isolates long, tested long"
    )
    names = F.array_join(F.transform("places", lambda place: F.get("drugs", place)), ";")
    return sets.join(drugs, "organism").select("organism", names.alias("antibiotics"), "isolates", "tested")
