SELECT r.organism, r.antibiotic, round(median(r.measurement_value) * 100) / 100 AS median_mic, count(*) AS n
FROM records AS r
WHERE r.year_inserted BETWEEN 2000 AND 2026
  AND r.measurement_value IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM drug_panels AS d
      WHERE d.panel = 'heatmap' AND d.organism = r.organism AND d.antibiotic = r.antibiotic
  )
GROUP BY r.organism, r.antibiotic
HAVING count(*) >= 10
