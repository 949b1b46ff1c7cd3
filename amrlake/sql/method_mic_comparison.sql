SELECT organism, antibiotic, laboratory_typing_method, count(*) AS n,
       round(median(measurement_value) * 100) / 100 AS median_mic
FROM records
WHERE measurement_value IS NOT NULL AND laboratory_typing_method IS NOT NULL
GROUP BY organism, antibiotic, laboratory_typing_method
