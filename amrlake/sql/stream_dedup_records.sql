WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS delivery_rank,
        count(*) OVER (PARTITION BY id) AS deliveries
    FROM amr_raw
)
SELECT
    id AS record_id,
    snapshot_file AS first_snapshot_file,
    fetched_at AS first_fetched_at,
    deliveries,
    CASE
        WHEN regexp_full_match(trim(measurement_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(measurement_value, ' ') AS DOUBLE)
    END AS measurement_value
FROM ranked
WHERE delivery_rank = 1 AND evidence = 'Laboratory Method'
