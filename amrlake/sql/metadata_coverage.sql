SELECT
    count(*) AS metadata_rows,
    count(isolation_country) AS with_country,
    count(DISTINCT isolation_country) AS unique_countries
FROM latest_meta
WHERE genome_id IN (SELECT genome_id FROM records)
