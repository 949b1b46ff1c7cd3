"""Report and panel edge cases with hand-derived answers, including row order."""

from __future__ import annotations

from amrlake.operators import Selection
from amrlake.plans import panels, reports
from amrlake.plans.enrichment import enrich, latest_metadata
from amrlake.schemas import DRUG_PANELS, REGIONS
from builders import metadata, records

KP = "Klebsiella pneumoniae"
SA = "Staphylococcus aureus"


def test_even_median_and_mean(spark):
    recs = records(spark, [{"measurement_value": v} for v in (1.0, 2.0, 4.0, 8.0, None)])
    (row,) = reports.top_pair_mic_summary(recs, min_n=1).collect()
    assert (row.times_tested, row.has_mic_value, row.median_mic, row.mean_mic) == (4, 4, 3.0, 3.75)


def test_rounding_is_half_away_on_the_double(spark):
    for value, expected in ((0.125, 0.13), (1.005, 1.0), (2.675, 2.68), (0.285, 0.28)):
        recs = records(spark, [{"measurement_value": value}])
        (row,) = reports.top_pair_mic_summary(recs, min_n=1).collect()
        assert row.mean_mic == expected, value


def test_minimum_support(spark):
    rows = [{"antibiotic": "a", "measurement_value": 1.0}] * 49 + [{"antibiotic": "b", "measurement_value": 1.0}] * 50
    out = reports.top_pair_mic_summary(records(spark, rows)).collect()
    assert [r.antibiotic for r in out] == ["b"]
    rows = [{"antibiotic": "colistin", "measurement_value": 1.0}] * 9 + [
        {"antibiotic": "imipenem", "measurement_value": 1.0}
    ] * 10
    panel = spark.createDataFrame(
        [("report", KP, "colistin"), ("report", KP, "imipenem")], DRUG_PANELS
    )
    out = reports.key_pair_mic_summary(records(spark, rows), panel).collect()
    assert [(r.antibiotic, r.n) for r in out] == [("imipenem", 10)]


def test_tie_at_the_cut_keeps_first_names_and_null_antibiotic_is_a_group(spark):
    drugs = [f"drug{i:02d}" for i in range(11)]
    rows = [{"antibiotic": d} for d in reversed(drugs)] + [{"antibiotic": None}] * 2
    out = reports.top_antibiotics_per_organism(records(spark, rows)).collect()
    assert [r.antibiotic for r in out] == [None] + drugs[:9]
    summary = reports.organism_summary(records(spark, rows)).collect()
    assert summary[0].antibiotics_tested == 11


def test_top_antibiotics_come_in_organism_summary_order(spark):
    rows = [{"organism": SA, "antibiotic": "x"}] * 3 + [{"organism": KP, "antibiotic": "y"}] * 5
    out = reports.top_antibiotics_per_organism(records(spark, rows)).collect()
    assert [r.organism for r in out] == [KP, SA]


def test_year_edges(spark):
    years = [1999, 2000, 2009, 2010, 2026, 2027, None]
    recs = records(spark, [{"year_inserted": y} for y in years])
    assert sorted(r.year_inserted for r in reports.yearly_coverage(recs).collect()) == [2010, 2026]
    bounds = panels.year_bounds(recs).collect()[0]
    assert (bounds.year_min, bounds.year_max) == (2000, 2026)
    assert reports.organism_summary(recs).collect()[0].total_records == 7
    assert panels.headline_metrics(recs).collect()[0].total == 4


def test_year_bounds_null_when_none_in_range(spark):
    recs = records(spark, [{"year_inserted": 1999}, {"year_inserted": None}])
    row = panels.year_bounds(recs).collect()[0]
    assert (row.year_min, row.year_max) == (None, None)


def test_two_panels_are_separate(spark):
    rows = [{"antibiotic": "tigecycline"}] * 10 + [{"antibiotic": "amikacin"}] * 10
    panel = spark.createDataFrame(
        [("report", KP, "tigecycline"), ("heatmap", KP, "amikacin")], DRUG_PANELS
    )
    recs = records(spark, rows)
    assert [r.antibiotic for r in reports.key_pair_mic_summary(recs, panel).collect()] == ["tigecycline"]
    assert [r.antibiotic for r in panels.median_mic_pairs(recs, panel).collect()] == ["amikacin"]


def test_join_cardinality_and_text_keys(spark):
    recs = records(
        spark,
        [{"genome_id": "573.1"}, {"genome_id": "573.10"}, {"genome_id": "573.2"}, {"genome_id": None}],
    )
    meta = metadata(
        spark,
        [
            {"genome_id": "573.10", "isolation_country": "Kenya"},
            {"genome_id": "573.2", "isolation_country": "Ghana"},
            {"genome_id": "573.2", "isolation_country": "Ghana"},
        ],
    )
    joined = enrich(recs, latest_metadata(meta)).orderBy("record_id").collect()
    assert [r.isolation_country for r in joined] == [None, "Kenya", "Ghana", None]
    assert reports.organism_summary(recs).collect()[0].unique_isolates == 3


def test_region_spelling_and_share(spark):
    regions = spark.createDataFrame([("Africa", "Ivory Coast"), ("Africa", "Kenya")], REGIONS)
    rows = [{"genome_id": "g1"}] + [{"genome_id": "g2"}] * 15
    recs = records(spark, rows)
    meta = metadata(spark, [{"genome_id": "g1", "isolation_country": "Ivory Coast"}, {"genome_id": "g2", "isolation_country": "Cote d'Ivoire"}])
    dim = latest_metadata(meta)
    spot = panels.region_spotlight(recs, dim, regions).collect()
    assert [(r.isolation_country, r.records) for r in spot] == [("Ivory Coast", 1)]
    share = panels.region_share(recs, dim, regions).collect()
    assert [(r.region_records, r.region_countries, r.pct_of_total) for r in share] == [(1, 1, 6.2)]


def test_region_share_empty_when_no_region_rows(spark):
    regions = spark.createDataFrame([("Africa", "Kenya")], REGIONS)
    dim = latest_metadata(metadata(spark, [{"genome_id": "573.1", "isolation_country": "Peru"}]))
    assert panels.region_share(records(spark, [{}]), dim, regions).count() == 0


def test_breakdown_text(spark):
    counts = spark.createDataFrame(
        [("Kenya", "B", 3), ("Kenya", "A", 1200)], "isolation_country string, organism string, records long"
    )
    (row,) = panels.country_totals(counts).collect()
    assert row.total_records == 1203
    assert row.hover == "<b>Kenya</b><br>  A: 1,200<br>  B: 3"


def test_no_metadata_keeps_records_and_country_panels_are_empty(spark):
    from amrlake.plans.enrichment import empty_metadata

    recs = records(spark, [{}, {}])
    enriched = enrich(recs, empty_metadata(spark))
    assert enriched.count() == 2
    assert panels.country_organism_counts(recs, empty_metadata(spark)).count() == 0


def test_selection(spark):
    recs = records(spark, [{"organism": KP}, {"organism": SA}, {"organism": SA, "year_inserted": None}])
    assert panels.headline_metrics(recs, Selection(organisms=(SA,))).collect()[0].total == 1
    empty = panels.headline_metrics(recs, Selection(organisms=())).collect()[0]
    assert (empty.total, empty.isolates, empty.antibiotics, empty.years_covered) == (0, 0, 0, 0)
    assert panels.records_by_organism(recs, Selection(years=(2022, 2030))).count() == 0


def test_top_antibiotics_for_first_organism(spark):
    rows = [{"organism": SA, "antibiotic": "x"}, {"organism": KP, "antibiotic": "y"}, {"organism": KP, "antibiotic": "y"}]
    out = panels.top_antibiotics_for_organism(records(spark, rows)).collect()
    assert [(r.antibiotic, r.times_tested) for r in out] == [("y", 2)]


def test_region_median_weights_repeated_values(spark):
    regions = spark.createDataFrame([("Africa", "Kenya")], REGIONS)
    rows = [{"genome_id": "g1", "measurement_value": v} for v in (1.0, 1.0, 1.0, 8.0)] + [
        {"genome_id": "g2", "measurement_value": v} for v in (2.0, None)
    ]
    meta = metadata(spark, [{"genome_id": "g1", "isolation_country": "Kenya"}, {"genome_id": "g2", "isolation_country": "Kenya"}])
    (row,) = panels.region_spotlight(records(spark, rows), latest_metadata(meta), regions).collect()
    assert (row.records, row.median_mic) == (6, 1.0)
