SELECT min(year_inserted) AS year_min, max(year_inserted) AS year_max
FROM records
WHERE year_inserted BETWEEN 2000 AND 2026
