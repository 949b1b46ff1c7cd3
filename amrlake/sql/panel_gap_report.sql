WITH panel AS (
    SELECT DISTINCT organism, antibiotic FROM drug_panels WHERE panel = 'report'
),
countries AS (
    SELECT organism, isolation_country, count(*) AS organism_records
    FROM enriched
    WHERE isolation_country IS NOT NULL
    GROUP BY organism, isolation_country
),
measured AS (
    SELECT DISTINCT organism, antibiotic, isolation_country
    FROM enriched
    WHERE isolation_country IS NOT NULL AND measurement_value IS NOT NULL
)
SELECT c.organism, p.antibiotic, c.isolation_country, c.organism_records
FROM countries AS c
JOIN panel AS p USING (organism)
WHERE NOT EXISTS (
    SELECT 1 FROM measured AS m
    WHERE m.organism = c.organism AND m.antibiotic = p.antibiotic AND m.isolation_country = c.isolation_country
)
