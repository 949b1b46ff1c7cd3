SELECT
    CAST(CASE GROUPING(organism, antibiotic, year_inserted) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
        AS level,
    organism,
    antibiotic,
    year_inserted,
    count(*) AS records,
    count(DISTINCT genome_id) AS isolates
FROM records
GROUP BY ROLLUP (organism, antibiotic, year_inserted)
