SELECT year_inserted, organism, count(*) AS records
FROM records
WHERE year_inserted BETWEEN 2010 AND 2026
GROUP BY year_inserted, organism
