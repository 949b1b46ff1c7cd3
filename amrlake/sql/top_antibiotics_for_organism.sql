SELECT antibiotic, count(*) AS times_tested
FROM records
WHERE organism = (SELECT min(organism) FROM records)
  AND year_inserted BETWEEN 2000 AND 2026
GROUP BY antibiotic
ORDER BY times_tested DESC, antibiotic ASC NULLS LAST
LIMIT 15
