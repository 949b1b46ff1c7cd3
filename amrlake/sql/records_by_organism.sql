SELECT organism, count(*) AS records
FROM records
WHERE year_inserted BETWEEN 2000 AND 2026
GROUP BY organism
