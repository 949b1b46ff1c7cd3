SELECT
    organism,
    antibiotic,
    count(*) AS records,
    count(DISTINCT genome_id) AS isolates,
    count(DISTINCT genome_id) FILTER (WHERE measurement_value IS NOT NULL) AS isolates_with_mic
FROM records
WHERE genome_id IS NOT NULL
GROUP BY organism, antibiotic
