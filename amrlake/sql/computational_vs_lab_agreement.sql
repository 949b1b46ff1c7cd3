WITH predicted AS (
    SELECT
        genome_id,
        antibiotic,
        CASE
            WHEN regexp_full_match(trim(measurement_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(measurement_value, ' ') AS DOUBLE)
        END AS value
    FROM latest_raw
    WHERE evidence = 'Computational Method'
),
lab AS (
    SELECT genome_id, antibiotic, measurement_value AS value, organism
    FROM latest_records
),
lab_pairs AS (
    SELECT genome_id, antibiotic, median(value) AS lab_mic, min(organism) AS organism
    FROM lab
    WHERE value > 0 AND genome_id IS NOT NULL AND antibiotic IS NOT NULL
    GROUP BY genome_id, antibiotic
),
predicted_pairs AS (
    SELECT genome_id, antibiotic, median(value) AS predicted_mic
    FROM predicted
    WHERE value > 0 AND genome_id IS NOT NULL AND antibiotic IS NOT NULL
    GROUP BY genome_id, antibiotic
)
SELECT
    l.organism,
    l.antibiotic,
    count(*) AS pairs,
    count(*) FILTER (WHERE greatest(l.lab_mic, p.predicted_mic) <= 2 * least(l.lab_mic, p.predicted_mic)) AS within_one,
    round_even(100.0 * count(*) FILTER (WHERE greatest(l.lab_mic, p.predicted_mic) <= 2 * least(l.lab_mic, p.predicted_mic))
               / count(*) * 10, 0) / 10 AS pct_within_one
FROM lab_pairs AS l
JOIN predicted_pairs AS p USING (genome_id, antibiotic)
GROUP BY l.organism, l.antibiotic
