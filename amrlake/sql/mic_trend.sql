SELECT
    organism,
    antibiotic,
    count(*) AS points,
    min(year_inserted) AS first_year,
    max(year_inserted) AS last_year,
    round(regr_slope(dilution, year_inserted), 6) AS dilutions_per_year
FROM (
    SELECT organism, antibiotic, year_inserted, genome_id, log2(median(measurement_value)) AS dilution
    FROM latest_records
    WHERE genome_id IS NOT NULL AND antibiotic IS NOT NULL AND measurement_value > 0
      AND year_inserted BETWEEN 2000 AND 2026
    GROUP BY ALL
)
GROUP BY organism, antibiotic
HAVING count(*) >= 10 AND min(year_inserted) < max(year_inserted)
