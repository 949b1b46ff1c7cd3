"""Mixing sources to target weights along a curriculum that changes over time.

Every source has a weight at certain times of the training run, from 0 (start) to 1 (end), and
a straight line between them.  The area under that line is the source's overall weight and
sets how many words it is to give.  The area up to a time says how many of them are due by
then.  Read backwards, this gives the time at which each document is due: the documents of a
source stand in a random but repeatable order, and the words before a document say where on
the line it falls.

No source gives more than ``max_repeats`` times its words.  What is cut off goes to the others
by weight.  Sources are added up in two steps, first in small slices of their order and then
over slices, so a source of any size is spread over many tasks.  Document texts take no part
in the planning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amrlake.llm.learning import hashed_share
from amrlake.sources.storage import store

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD  # with the white space before it
SLICE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pieces(schedule: DataFrame) -> DataFrame:
    """Per source, its overall ``weight`` and the pieces of its line with the area before each."""
    by_time = Window.partitionBy("source").orderBy("time")
    width = F.lead("time").over(by_time) - F.col("time")
    area = width * (F.col("weight") + F.lead("weight").over(by_time)) / 2
    lines = schedule.select(
        "source", "time", "weight", width.alias("width"), F.lead("weight").over(by_time).alias("next"), area.alias("area")
    ).where("width > 0")
    before = F.sum("area").over(by_time) - F.col("area")
    piece = F.struct("time", "width", F.col("weight").alias("first"), F.col("next").alias("last"), "area", "before")
    return (
        lines.withColumn("before", before)
        .groupBy("source")
        .agg(F.sum("area").alias("weight"), F.array_sort(F.collect_list(piece)).alias("pieces"))
        .where("weight > 0")
    )


def source_targets(sizes: DataFrame, schedule: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Words each source is to give: its share of ``total_share`` times all words, at most its cap.

    ``sizes`` has ``source`` and ``source_size``.  A source without a schedule gives nothing.
    """
    weighed = _pieces(schedule).withColumnRenamed("source", "scheduled")
    sources = sizes.join(weighed, F.col("source").eqNullSafe(F.col("scheduled")), "left").drop("scheduled")
    sources = store(sources.fillna(0.0, ["weight"]).withColumn("cap", F.col("source_size") * max_repeats), "mix-sources")
    demand = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # The level is the words due for each unit of weight.  It rises as sources reach their caps.
    level, before = 0.0, None
    while level != before:
        full = F.col("cap") <= F.col("weight") * level
        given, weight = sources.agg(
            F.sum(F.when(full & (F.col("weight") > 0), F.col("cap"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        before, level = level, max(level, (demand - (given or 0)) / weight) if weight else level
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"), "weight", "pieces")


def _due(share: Column) -> Column:
    """The time at which ``share`` of a source's words have been given."""
    area = share * F.col("weight")
    at = F.element_at(F.filter("pieces", lambda p: (p["before"] <= area) & (p["area"] > 0)), -1)
    rest = F.greatest(area - at["before"], F.lit(0.0))
    slope = (at["last"] - at["first"]) / at["width"]
    root = F.sqrt(F.greatest(at["first"] * at["first"] + 2 * slope * rest, F.lit(0.0)))
    return F.when(rest == 0, at["time"]).otherwise(
        F.least(at["time"] + at["width"], at["time"] + 2 * rest / (at["first"] + root))
    )


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 11,
    whole: bool = False,
) -> DataFrame:
    """How many words each document gives, and when.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; ``schedule`` has ``source``, ``time`` and
    ``weight``.  Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken``
    (words given, repeats included) and ``positions`` (a time from 0 to 1 for each use).  One
    document of a source may be used in part, so that the source meets its target exactly.  With
    ``whole``, that document is used whole or not at all, whichever is nearer the target, and the source
    misses it by half of that document at most.
    A document without words has no position, like one that is not used.
    """
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), hashed_share(F.col("doc_id"), seed).alias("place")
    )
    sized = store(sized, "mix-sizes")
    slices = max(1, sized.count() // SLICE_ROWS)
    sized = sized.withColumn("slice", F.floor(F.col("place") * slices))
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    up_to = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
    starts = totals.withColumn("slice_start", up_to - F.col("slice_size"))
    sizes = totals.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, schedule, total_share, max_repeats)
    plan = store(
        starts.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.col("s.source").alias("of"), F.col("slice").alias("in"), "slice_start", "source_size", "target", "weight", "pieces"),
        "mix-plan",
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
    ordered = sized.withColumn("inside", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = ordered.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    start = F.col("slice_start") + F.col("inside")
    extra = F.least(F.col("size"), F.greatest(F.lit(0), words - rounds * F.col("source_size") - start))
    if whole:
        extra = F.when(2 * extra >= F.col("size"), F.col("size")).otherwise(0)
    uses = F.when(F.col("size") == 0, 0).otherwise(rounds + (extra > 0).cast("long"))
    numbers = F.filter(F.sequence(F.lit(0), F.lit(max_repeats)), lambda i: i < uses)
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (rounds * F.col("size") + extra).alias("taken"),
        F.transform(numbers, lambda i: _due((i * F.col("source_size") + start) / F.col("target"))).alias("positions"),
    )


def mix_documents(
    documents: DataFrame, schedule: DataFrame, total_share: float = 1.5, max_repeats: int = 2, whole: bool = False
) -> DataFrame:
    """The training order: each document once for every use, sorted by ``position`` over the whole result.

    All columns are kept; ``position`` and ``words`` (how many words of the text to use) are added
    and replace columns of the same name.  Rows that share a ``doc_id`` share their uses, and so do
    rows without one.  The text
    of a document used in part ends after its last used word.  ``whole`` is that of :func:`plan_mix`.
    """
    plan = plan_mix(documents, schedule, total_share, max_repeats, whole=whole).where(F.size("positions") > 0)
    uses = plan.groupBy(F.col("doc_id").alias("_used")).agg(F.max(F.struct("taken", "size", "positions")).alias("_mix"))
    kept = [c for c in documents.columns if c not in ("position", "words")]
    used = documents.select(*kept).join(uses, F.col("doc_id").eqNullSafe(F.col("_used")))
    placed = used.select(*kept, "_mix", F.posexplode("_mix.positions").alias("_use", "position"))
    words = F.least(F.col("_mix.size"), F.col("_mix.taken") - F.col("_use") * F.col("_mix.size"))
    spaced = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    cut = F.array_join(F.slice(spaced, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("_mix.size"), cut).otherwise(F.col("text"))
    return placed.withColumn("words", words).withColumn("text", text).drop("_mix", "_use").orderBy("position", "doc_id")


def ramped_schedule(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), tilt: float = 0.5) -> DataFrame:
    """A schedule for ``source`` names: weights repeat in name order, NULL last.

    The heaviest sources fade by ``tilt`` towards the end and the lightest ones grow by as much, so
    that the run ends on the rarer text; the overall weights stay as given.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    change = F.when(F.col("overall") == max(weights), tilt).when(F.col("overall") == min(weights), -tilt).otherwise(0.0)
    named = sources.select("source").distinct().withColumn("overall", weight)
    ends = (named.select("source", F.lit(t).alias("time"), (F.col("overall") * (1 + s * change)).alias("weight")) for t, s in ((0.0, 1), (1.0, -1)))
    return reduce(DataFrame.unionByName, ends)
