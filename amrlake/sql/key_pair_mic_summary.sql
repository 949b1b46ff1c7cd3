SELECT
    r.organism,
    r.antibiotic,
    count(*) AS n,
    round(min(r.measurement_value) * 100) / 100 AS mic_min,
    round(median(r.measurement_value) * 100) / 100 AS mic_median,
    round(max(r.measurement_value) * 100) / 100 AS mic_max,
    round(favg(r.measurement_value) * 100) / 100 AS mic_mean
FROM records AS r
WHERE r.measurement_value IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM drug_panels AS d
      WHERE d.panel = 'report' AND d.organism = r.organism AND d.antibiotic = r.antibiotic
  )
GROUP BY r.organism, r.antibiotic
HAVING count(*) >= 10
