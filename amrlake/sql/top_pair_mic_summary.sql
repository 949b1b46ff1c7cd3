SELECT
    organism,
    antibiotic,
    count(*) AS times_tested,
    count(measurement_value) AS has_mic_value,
    round(favg(measurement_value) * 100) / 100 AS mean_mic,
    round(median(measurement_value) * 100) / 100 AS median_mic
FROM records
WHERE measurement_value IS NOT NULL
GROUP BY organism, antibiotic
HAVING count(*) >= 50
ORDER BY times_tested DESC, organism ASC NULLS LAST, antibiotic ASC NULLS LAST
LIMIT 15
