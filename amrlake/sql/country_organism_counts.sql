SELECT isolation_country, organism, count(*) AS records
FROM enriched
WHERE year_inserted BETWEEN 2000 AND 2026 AND isolation_country IS NOT NULL
GROUP BY isolation_country, organism
