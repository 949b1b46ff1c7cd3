WITH versions AS (
    SELECT
        id,
        snapshot_file,
        evidence,
        antibiotic,
        CASE
            WHEN regexp_full_match(trim(measurement_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(measurement_value, ' ') AS DOUBLE)
        END AS value,
        TRY_CAST(trunc(CASE
            WHEN regexp_full_match(trim(taxon_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(taxon_id, ' ') AS DOUBLE)
        END) AS BIGINT) AS taxon,
        row_number() OVER (PARTITION BY id ORDER BY regexp_extract(snapshot_file, '_amr_([0-9]{8})[.]json$', 1), fetched_at) AS first_rank,
        row_number() OVER (PARTITION BY id ORDER BY regexp_extract(snapshot_file, '_amr_([0-9]{8})[.]json$', 1) DESC, fetched_at DESC) AS latest_rank,
        count(DISTINCT snapshot_file) OVER (PARTITION BY id) AS files
    FROM amr_raw
),
per_id AS (
    SELECT l.id, l.antibiotic, l.taxon, f.value AS first_value, l.value AS latest_value
    FROM versions AS l
    JOIN versions AS f ON f.id = l.id AND f.first_rank = 1
    WHERE l.latest_rank = 1 AND l.files >= 2 AND l.evidence = 'Laboratory Method' AND l.value IS NOT NULL
)
SELECT
    coalesce(p.name, 'Unknown') AS organism,
    i.antibiotic,
    count(*) AS redelivered,
    count(*) FILTER (WHERE i.first_value IS NULL OR i.first_value <> i.latest_value) AS changed,
    avg(CASE WHEN i.first_value > 0 AND i.latest_value > 0 THEN abs(log2(i.latest_value / i.first_value)) END) AS mean_abs_dilutions,
    max(CASE WHEN i.first_value > 0 AND i.latest_value > 0 THEN abs(log2(i.latest_value / i.first_value)) END) AS max_abs_dilutions
FROM per_id AS i
LEFT JOIN pathogens AS p ON p.taxon_id = i.taxon
GROUP BY ALL
