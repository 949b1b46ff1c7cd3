SELECT
    organism,
    count(*) AS total_records,
    count(DISTINCT antibiotic) AS antibiotics_tested,
    count(DISTINCT genome_id) AS unique_isolates
FROM records
GROUP BY organism
ORDER BY total_records DESC, organism
