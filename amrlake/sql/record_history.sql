WITH days AS (
    SELECT * EXCLUDE (day_rank)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY fetched_at DESC, snapshot_file DESC) AS day_rank
        FROM (
            SELECT *, strptime(regexp_extract(snapshot_file, '_amr_([0-9]{8})[.]json$', 1), '%Y%m%d')::DATE AS day
            FROM amr_raw
        )
    )
    WHERE day_rank = 1
),
contents AS (
    SELECT *, row(genome_id, genome_name, taxon_id, antibiotic, measurement, measurement_sign, measurement_value,
        measurement_unit, laboratory_typing_method, evidence, pmid, date_inserted) AS content
    FROM days
),
versions AS (
    SELECT *, row_number() OVER by_day AS place, lag(content) OVER by_day AS before
    FROM contents
    WINDOW by_day AS (PARTITION BY id ORDER BY day)
)
SELECT
    id,
    CAST(row_number() OVER by_day AS INTEGER) AS version,
    day AS valid_from,
    lead(day) OVER by_day AS valid_to,
    genome_id, genome_name, taxon_id, antibiotic, measurement, measurement_sign, measurement_value,
    measurement_unit, laboratory_typing_method, evidence, pmid, date_inserted
FROM versions
WHERE place = 1 OR content IS DISTINCT FROM before
WINDOW by_day AS (PARTITION BY id ORDER BY day)
