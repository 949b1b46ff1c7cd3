"""The batch reports as they stood on each snapshot day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake.functions import snapshot_date
from amrlake.plans.records import normalize_records
from amrlake.plans.reports import all_reports
from amrlake.sources.storage import store

_ITEMS = ("antibiotic", "laboratory_typing_method", "year_inserted")


def records_by_day(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """The laboratory records as known on each snapshot day, ``as_of``.

    A record's latest version counts from its snapshot day until the next day that delivers the record
    again.  Versions are found in one shuffle and stored; their days are listed only when a report
    counts them, before anything is shuffled.
    """
    day = F.try_to_date(snapshot_date("snapshot_file"), "yyyyMMdd")
    dated = raw.withColumn("day", day).where("day is not null")
    days = [row["day"] for row in dated.select("day").distinct().orderBy("day").collect()]  # one per snapshot day
    per_id = Window.partitionBy("id").orderBy("day", "fetched_at")
    # Of a day's rows the last one stays, so the next row of the record is of a later day.
    last_of_day = dated.withColumn("until", F.lead("day").over(per_id)).where("until is null or until <> day")
    # The days travel inside the id, which normalizing passes on as it is.
    valid = last_of_day.withColumn("id", F.struct(F.col("day").alias("valid_from"), F.col("until").alias("valid_to")))
    records = store(normalize_records(valid, pathogens).select("record_id.*", "*").drop("record_id"), "record-versions")
    known = F.filter(
        F.array(*map(F.lit, days)).cast("array<date>"),
        lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))),
    )
    return records.withColumn("as_of", F.explode(known)).drop("valid_from", "valid_to")


def past_reports(raw: DataFrame, pathogens: DataFrame, drug_panels: DataFrame) -> DataFrame:
    """All six batch reports for every snapshot day, one row per number.

    ``item`` is the row's antibiotic, typing method or year, and ``measure`` the name of the number.
    The last day's rows are today's reports over each record's latest version.
    """
    rows = []
    for name, report in all_reports(records_by_day(raw, pathogens), drug_panels, by=("as_of",)).items():
        keys = {"as_of", "organism", *_ITEMS}
        item = next((F.col(c).cast("string") for c in _ITEMS if c in report.columns), F.lit(None).cast("string"))
        numbers = [
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys
        ]
        organism = F.col("organism") if "organism" in report.columns else F.lit(None).cast("string")
        rows.append(
            report.select(
                "as_of",
                F.lit(name).alias("report"),
                organism.alias("organism"),
                item.alias("item"),
                F.explode(F.array(*numbers)).alias("number"),
            ).select("as_of", "report", "organism", "item", "number.*")
        )
    return reduce(DataFrame.unionByName, rows)
