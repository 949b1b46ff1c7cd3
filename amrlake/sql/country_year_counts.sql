SELECT isolation_country, year_inserted, count(*) AS records, count(DISTINCT genome_id) AS isolates
FROM enriched
WHERE isolation_country IS NOT NULL AND year_inserted IS NOT NULL
GROUP BY isolation_country, year_inserted
