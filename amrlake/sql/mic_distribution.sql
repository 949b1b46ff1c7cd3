SELECT
    organism,
    antibiotic,
    measurement_value,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY organism, antibiotic) AS share
FROM records
WHERE measurement_value IS NOT NULL
GROUP BY organism, antibiotic, measurement_value
