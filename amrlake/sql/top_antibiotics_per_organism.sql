SELECT organism, antibiotic, times_tested
FROM (
    SELECT
        organism,
        antibiotic,
        count(*) AS times_tested,
        row_number() OVER (PARTITION BY organism ORDER BY count(*) DESC, antibiotic ASC NULLS LAST) AS drug_rank
    FROM records
    GROUP BY organism, antibiotic
)
WHERE drug_rank <= 10
