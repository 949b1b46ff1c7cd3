SELECT
    count(*) AS total,
    count(DISTINCT genome_id) AS isolates,
    count(DISTINCT antibiotic) AS antibiotics,
    count(DISTINCT year_inserted) AS years_covered
FROM records
WHERE year_inserted BETWEEN (SELECT min(year_inserted) FROM records WHERE year_inserted BETWEEN 2000 AND 2026)
                        AND (SELECT max(year_inserted) FROM records WHERE year_inserted BETWEEN 2000 AND 2026)
