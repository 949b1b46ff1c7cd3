-- The six reports over each snapshot day's latest record versions, one row per number.
WITH days AS (
    SELECT DISTINCT strptime(regexp_extract(snapshot_file, '([0-9]{8})[.]json$', 1), '%Y%m%d')::DATE AS as_of FROM amr_raw
), versions AS (
    SELECT DISTINCT ON (id, snapshot_file)
        id, strptime(regexp_extract(snapshot_file, '([0-9]{8})[.]json$', 1), '%Y%m%d')::DATE AS day, fetched_at, evidence, snapshot_file
    FROM amr_raw
), latest AS (
    SELECT as_of, id, arg_max(snapshot_file, (day, fetched_at)) AS snapshot_file
    FROM days JOIN versions ON day <= as_of
    GROUP BY as_of, id
), r AS (
    SELECT l.as_of, d.* FROM latest AS l JOIN delivered_records AS d ON d.record_id = l.id AND d.snapshot_file = l.snapshot_file
), q1 AS (
    SELECT as_of, organism, count(*) AS total_records, count(DISTINCT antibiotic) AS antibiotics_tested,
        count(DISTINCT genome_id) AS unique_isolates
    FROM r GROUP BY ALL
), q2 AS (
    SELECT as_of, organism, antibiotic, count(*) AS times_tested FROM r GROUP BY as_of, organism, antibiotic
    QUALIFY row_number() OVER (PARTITION BY as_of, organism ORDER BY count(*) DESC, antibiotic NULLS LAST) <= 10
), valued AS (
    SELECT as_of, organism, antibiotic, count(*) AS n, min(measurement_value) AS low, median(measurement_value) AS middle,
        max(measurement_value) AS high, favg(measurement_value) AS mean
    FROM r WHERE measurement_value IS NOT NULL GROUP BY ALL
), q3 AS (
    SELECT * FROM valued WHERE n >= 50
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY n DESC, organism, antibiotic NULLS LAST) <= 15
), q4 AS (
    SELECT as_of, year_inserted, organism, count(*) AS records FROM r WHERE year_inserted BETWEEN 2010 AND 2026 GROUP BY ALL
), q5 AS (
    SELECT as_of, laboratory_typing_method AS method, count(*) AS n, count(DISTINCT organism) AS organisms_covered
    FROM r WHERE laboratory_typing_method IS NOT NULL GROUP BY ALL
), q6 AS (
    SELECT * FROM valued SEMI JOIN (FROM drug_panels WHERE panel = 'report') USING (organism, antibiotic) WHERE n >= 10
), numbers AS (
    SELECT as_of, 'q1_records_by_organism' AS report, organism, NULL AS item, unnest([
        {m: 'total_records', v: total_records::DOUBLE}, {m: 'antibiotics_tested', v: antibiotics_tested},
        {m: 'unique_isolates', v: unique_isolates}]) AS x FROM q1
    UNION ALL
    SELECT as_of, 'q2_top_antibiotics_per_organism', organism, antibiotic, {m: 'times_tested', v: times_tested::DOUBLE} FROM q2
    UNION ALL
    SELECT as_of, 'q3_organism_antibiotic_mic_summary', organism, antibiotic, unnest([
        {m: 'times_tested', v: n::DOUBLE}, {m: 'has_mic_value', v: n},
        {m: 'mean_mic', v: round(mean * 100) / 100}, {m: 'median_mic', v: round(middle * 100) / 100}]) FROM q3
    UNION ALL
    SELECT as_of, 'q4_records_by_year_organism', organism, year_inserted::VARCHAR, {m: 'records', v: records::DOUBLE} FROM q4
    UNION ALL
    SELECT as_of, 'q5_typing_methods', NULL, method, unnest([
        {m: 'n', v: n::DOUBLE}, {m: 'organisms_covered', v: organisms_covered}]) FROM q5
    UNION ALL
    SELECT as_of, 'q6_key_clinical_pairs_mic', organism, antibiotic, unnest([
        {m: 'n', v: n::DOUBLE}, {m: 'mic_min', v: round(low * 100) / 100}, {m: 'mic_median', v: round(middle * 100) / 100},
        {m: 'mic_max', v: round(high * 100) / 100}, {m: 'mic_mean', v: round(mean * 100) / 100}]) FROM q6
)
SELECT as_of, report, organism, item, x.m AS measure, x.v AS value FROM numbers
