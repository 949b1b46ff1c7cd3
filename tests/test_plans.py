"""Physical plans: filters reach the scan, columns are pruned, Python stays out of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from amrlake import queries, schemas
from amrlake.operators import Selection, conform_schema, graph
from amrlake.plans.enrichment import enrich, latest_metadata
from amrlake.plans.records import records_at
from amrlake.sources.storage import replace_table, store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_filter_and_projection_reach_the_scan(spark, sf_small):
    text = plan_text(queries.organism_summary(spark, sf_small))
    assert "EqualTo(evidence,Laboratory Method)" in text
    assert "ReadSchema: struct<genome_id:string,taxon_id:string,antibiotic:string,evidence:string>" in text


def test_pathogen_lookup_is_broadcast(spark, sf_small):
    text = plan_text(queries.organism_summary(spark, sf_small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_reports_run_without_python(spark, sf_small):
    for name in (
        "organism_summary",
        "top_antibiotics_per_organism",
        "top_pair_mic_summary",
        "yearly_coverage",
        "typing_method_breakdown",
        "key_pair_mic_summary",
        "country_totals",
        "region_spotlight",
        "mic50_mic90",
        "coverage_rollup",
    ):
        text = plan_text(getattr(queries, name)(spark, sf_small))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_country_filter_turns_the_view_join_inner(spark, sf_small):
    df = queries.country_organism_counts(spark, sf_small)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    joins = [line.strip() for line in optimized.splitlines() if "Join " in line]
    metadata_joins = [j for j in joins if "genome_id" in j]
    assert metadata_joins and all("Join Inner" in j for j in metadata_joins)


def test_year_selection_is_pushed_to_stored_records(spark, sf_small, tmp_path):
    from amrlake.plans import panels

    path = str(tmp_path / "records")
    records_at(spark, sf_small).write.parquet(path)
    text = plan_text(panels.records_by_organism(spark.read.parquet(path)))
    assert "GreaterThanOrEqual(year_inserted,2000)" in text


def test_small_lookups_are_broadcast_at_default_settings(spark, sf_small):
    from amrlake.queries import organism_summary

    assert "BroadcastHashJoin" in plan_text(organism_summary(spark, sf_small))


def test_page_bodies_stay_out_of_the_shuffle(spark, sf_small):
    text = plan_text(queries.crawl_page_audit(spark, sf_small))
    assert text.rindex("Exchange hashpartitioning") < text.index("body#")


def test_selected_years_reach_the_scan_of_a_stored_table(spark, sf_small, tmp_path):
    stored = str(tmp_path / "records")
    replace_table(spark, records_at(spark, sf_small), stored)
    selection = Selection(organisms=("Klebsiella pneumoniae",), years=(2015, 2020))
    picked = queries.records_by_organism(spark, sf_small, stored=stored, selection=selection)
    text = plan_text(picked)
    assert "GreaterThanOrEqual(year_inserted,2015)" in text and "amr_raw" not in text
    assert {r.organism for r in picked.collect()} <= {"Klebsiella pneumoniae"}
    derived = queries.records_by_organism(spark, sf_small, selection=selection)
    assert picked.collect() == derived.collect()


@pytest.fixture
def splits_small_partitions(spark):
    """Settings under which a skewed partition of a few hundred kilobytes is split."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_hot_isolate_is_split_when_records_meet_metadata(spark, splits_small_partitions):
    isolate = F.when(F.col("id") % 3 == 0, "1280.9999999").otherwise(F.concat(F.lit("573."), F.col("id") % 5000))
    rows = spark.range(120_000).select(isolate.alias("genome_id"), F.sha2(F.col("id").cast("string"), 256).alias("measurement"))
    records = conform_schema(rows, schemas.RECORDS)
    fetched = records.select("genome_id").distinct().withColumn("isolation_country", F.lit("Peru"))
    dimension = store(latest_metadata(conform_schema(fetched, schemas.METADATA)), "hot-isolate-metadata")
    joined = enrich(store(records, "hot-isolate-records"), dimension)
    assert len(joined.collect()) == 120_000
    assert "SortMergeJoin(skew=true)" in plan_text(joined)


def test_the_centre_of_a_large_group_is_split_in_the_component_search(spark, splits_small_partitions):
    others = spark.range(150_000).select(F.xxhash64("id").alias("id"))
    below = others.select(F.col("id").alias("a"), F.lit(-(2**63)).alias("b"))
    above = others.select(F.lit(2**63 - 1).alias("a"), F.col("id").alias("b"))
    for edges, step in ((below, graph._point_larger), (above, graph._point_smaller)):
        linked = step(store(edges, "star"))
        linked.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(linked), step.__name__
