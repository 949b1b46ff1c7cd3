SELECT organism, antibiotic, year_inserted, count(*) AS n, round(median(measurement_value) * 100) / 100 AS median_mic
FROM records
WHERE measurement_value IS NOT NULL AND year_inserted IS NOT NULL
GROUP BY organism, antibiotic, year_inserted
