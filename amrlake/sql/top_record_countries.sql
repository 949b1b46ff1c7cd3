SELECT isolation_country, count(*) AS n
FROM enriched
WHERE isolation_country IS NOT NULL
GROUP BY isolation_country
ORDER BY n DESC, isolation_country
LIMIT 15
