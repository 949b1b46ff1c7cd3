SELECT 'q1_records_by_organism' AS report, count(DISTINCT organism) AS rows FROM records
UNION ALL
SELECT 'q2_top_antibiotics_per_organism', sum(least(n_drugs, 10))::BIGINT
FROM (SELECT organism, count(DISTINCT coalesce(antibiotic, chr(0))) AS n_drugs FROM records GROUP BY organism)
UNION ALL
SELECT 'q3_organism_antibiotic_mic_summary', least(count(*), 15)
FROM (SELECT 1 FROM records WHERE measurement_value IS NOT NULL GROUP BY organism, antibiotic HAVING count(*) >= 50)
UNION ALL
SELECT 'q4_records_by_year_organism', count(*)
FROM (SELECT DISTINCT year_inserted, organism FROM records WHERE year_inserted BETWEEN 2010 AND 2026)
UNION ALL
SELECT 'q5_typing_methods', count(DISTINCT laboratory_typing_method) FROM records
UNION ALL
SELECT 'q6_key_clinical_pairs_mic', count(*)
FROM (
    SELECT 1 FROM records AS r
    WHERE r.measurement_value IS NOT NULL
      AND EXISTS (SELECT 1 FROM drug_panels AS d WHERE d.panel = 'report' AND d.organism = r.organism AND d.antibiotic = r.antibiotic)
    GROUP BY r.organism, r.antibiotic
    HAVING count(*) >= 10
)
