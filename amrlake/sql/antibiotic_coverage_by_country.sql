SELECT
    isolation_country,
    count(*) AS records,
    count(DISTINCT antibiotic) AS antibiotics,
    count(DISTINCT organism) AS organisms,
    count(DISTINCT genome_id) AS isolates
FROM enriched
WHERE isolation_country IS NOT NULL
GROUP BY isolation_country
