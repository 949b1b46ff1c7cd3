WITH counted AS (
    SELECT organism, antibiotic, measurement_value, count(*) AS c
    FROM records
    WHERE measurement_value IS NOT NULL
    GROUP BY organism, antibiotic, measurement_value
),
cumulative AS (
    SELECT
        *,
        sum(c) OVER (PARTITION BY organism, antibiotic ORDER BY measurement_value
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(c) OVER (PARTITION BY organism, antibiotic) AS n
    FROM counted
)
SELECT
    organism,
    antibiotic,
    max(n)::BIGINT AS n,
    min(measurement_value) FILTER (WHERE 2 * cum >= n) AS mic50,
    min(measurement_value) FILTER (WHERE 10 * cum >= 9 * n) AS mic90
FROM cumulative
GROUP BY organism, antibiotic
