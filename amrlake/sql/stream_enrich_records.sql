-- Each record's first delivery with its isolate's latest metadata by then, else the first of the next 28 days.
WITH first_delivery AS (
    SELECT id, snapshot_file, evidence FROM amr_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, snapshot_file) = 1
),
candidates AS (
    SELECT d.*, m.fetched_at AS metadata_fetched_at,
        m.isolation_country, m.host_name, m.host_group, m.collection_date, m.genome_quality
    FROM delivered_records AS d
    JOIN first_delivery AS f
        ON d.record_id = f.id AND d.snapshot_file = f.snapshot_file AND f.evidence = 'Laboratory Method'
    LEFT JOIN genome_metadata AS m
        ON d.genome_id = m.genome_id AND m.fetched_at <= d.delivered_at + INTERVAL 28 DAY
)
SELECT
    record_id, genome_id, organism, antibiotic, measurement, measurement_sign, measurement_value, measurement_unit,
    laboratory_typing_method, year_inserted,
    isolation_country, host_name, host_group, collection_date, genome_quality, delivered_at, metadata_fetched_at
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY metadata_fetched_at <= delivered_at DESC NULLS LAST,
        CASE WHEN metadata_fetched_at <= delivered_at THEN -epoch_us(metadata_fetched_at) ELSE epoch_us(metadata_fetched_at) END
) = 1
