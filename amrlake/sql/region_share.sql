SELECT
    s.region_records,
    s.region_countries,
    CASE WHEN t.total = 0 THEN 0.0 ELSE round_even(100.0 * s.region_records / t.total * 10, 0) / 10 END AS pct_of_total
FROM (
    SELECT count(*) AS region_records, count(DISTINCT isolation_country) AS region_countries
    FROM enriched
    WHERE year_inserted BETWEEN 2000 AND 2026
      AND isolation_country IN (SELECT country FROM regions WHERE region = 'Africa')
) AS s,
(SELECT count(*) AS total FROM records WHERE year_inserted BETWEEN 2000 AND 2026) AS t
WHERE s.region_records > 0
