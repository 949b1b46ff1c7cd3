SELECT
    count(*) AS total_rows,
    count(isolation_country) AS with_country,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(isolation_country) / count(*) * 10, 0) / 10 END
        AS pct_with_country
FROM enriched
