SELECT organism, first_year, count(*) AS isolates
FROM (
    SELECT organism, genome_id, min(year_inserted) AS first_year
    FROM records
    WHERE genome_id IS NOT NULL AND year_inserted IS NOT NULL
    GROUP BY organism, genome_id
)
GROUP BY organism, first_year
