SELECT
    e.isolation_country,
    e.organism,
    count(*) AS records,
    round(median(e.measurement_value) * 100) / 100 AS median_mic
FROM enriched AS e
WHERE e.year_inserted BETWEEN 2000 AND 2026
  AND e.isolation_country IN (SELECT country FROM regions WHERE region = 'Africa')
GROUP BY e.isolation_country, e.organism
