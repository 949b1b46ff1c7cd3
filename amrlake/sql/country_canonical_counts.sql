SELECT
    strip_accents(lower(trim(isolation_country))) AS form,
    count(DISTINCT isolation_country) AS spellings,
    count(*) AS records,
    count(DISTINCT genome_id) AS isolates
FROM enriched
WHERE isolation_country IS NOT NULL
GROUP BY 1
