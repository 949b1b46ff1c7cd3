WITH pages AS (
    SELECT DISTINCT organism AS page, organism FROM records
    UNION ALL
    SELECT DISTINCT NULL, organism FROM records
),
shown AS (
    SELECT p.page, e.*, e.isolation_country IN (SELECT country FROM regions WHERE region = 'Africa') AS inside
    FROM pages AS p
    LEFT JOIN enriched AS e ON e.organism = p.organism AND e.year_inserted BETWEEN 2000 AND 2026
),
selected AS (SELECT * FROM shown WHERE organism IS NOT NULL),
headlines AS (
    UNPIVOT (
        SELECT page, count(organism) AS total, count(DISTINCT genome_id) AS isolates,
            count(DISTINCT antibiotic) AS antibiotics, count(DISTINCT year_inserted) AS years_covered
        FROM shown GROUP BY page
    ) ON total, isolates, antibiotics, years_covered INTO NAME item VALUE value
),
shares AS (
    SELECT page, count(*) FILTER (inside) AS region_records,
        count(DISTINCT isolation_country) FILTER (inside) AS region_countries, count(*) AS everything
    FROM selected GROUP BY page HAVING count(*) FILTER (inside) > 0
)
SELECT page, 'headline_metrics' AS panel, NULL AS organism, item, CAST(value AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS median_mic
FROM headlines
UNION ALL SELECT page, 'records_by_organism', organism, NULL, count(*), NULL FROM selected GROUP BY page, organism
UNION ALL SELECT page, 'records_over_time', organism, CAST(year_inserted AS VARCHAR), count(*), NULL
FROM selected GROUP BY page, organism, year_inserted
UNION ALL SELECT page, 'median_mic_pairs', organism, antibiotic, count(*), round(median(measurement_value) * 100) / 100
FROM selected
WHERE measurement_value IS NOT NULL
  AND (organism, antibiotic) IN (SELECT (organism, antibiotic) FROM drug_panels WHERE panel = 'heatmap')
GROUP BY page, organism, antibiotic HAVING count(*) >= 10
UNION ALL SELECT page, 'country_organism_counts', organism, isolation_country, count(*), NULL
FROM selected WHERE isolation_country IS NOT NULL GROUP BY page, organism, isolation_country
UNION ALL SELECT page, 'region_spotlight', organism, isolation_country, count(*), round(median(measurement_value) * 100) / 100
FROM selected WHERE inside GROUP BY page, organism, isolation_country
UNION ALL SELECT page, 'region_share', NULL, 'region_records', region_records, NULL FROM shares
UNION ALL SELECT page, 'region_share', NULL, 'region_countries', region_countries, NULL FROM shares
UNION ALL SELECT page, 'region_share', NULL, 'pct_of_total', round_even(100.0 * region_records / everything * 10, 0) / 10, NULL FROM shares
UNION ALL (
    SELECT page, 'top_antibiotics_for_organism', organism, antibiotic, count(*), NULL
    FROM selected WHERE page IS NOT NULL GROUP BY page, organism, antibiotic
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY count(*) DESC, antibiotic NULLS LAST) <= 15
)
