SELECT isolation_country, count(*) AS n
FROM latest_meta
WHERE genome_id IN (SELECT genome_id FROM records) AND isolation_country IS NOT NULL
GROUP BY isolation_country
ORDER BY n DESC, isolation_country
LIMIT 10
