WITH answers AS (
    SELECT DISTINCT batch_id, attempt, fetched_at,
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS items
    FROM metadata_responses
    WHERE status = 200 AND json_valid(body)
),
objects AS (
    SELECT batch_id, attempt, fetched_at, i AS place, items[i] AS e
    FROM answers, range(1, len(items) + 1) AS t(i)
),
fields AS (
    SELECT batch_id, attempt, fetched_at, place, e ->> '$.genome_id' AS genome_id,
        e ->> '$.isolation_country' AS isolation_country,
        e ->> '$.host_name' AS host_name,
        e ->> '$.host_group' AS host_group,
        e ->> '$.host_common_name' AS host_common_name,
        e ->> '$.collection_date' AS collection_date,
        e ->> '$.genome_quality' AS genome_quality,
        e ->> '$.genome_status' AS genome_status,
        e ->> '$.sequencing_status' AS sequencing_status
    FROM objects
)
SELECT genome_id, isolation_country, host_name, host_group, host_common_name, collection_date, genome_quality,
    genome_status, sequencing_status, batch_id, fetched_at
FROM fields
WHERE genome_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY genome_id ORDER BY fetched_at DESC, batch_id DESC, attempt DESC, place DESC) = 1
