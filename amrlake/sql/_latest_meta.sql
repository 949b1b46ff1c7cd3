-- Each isolate's latest metadata fetch.
SELECT * EXCLUDE (fetch_rank)
FROM (
    SELECT *, row_number() OVER (PARTITION BY genome_id ORDER BY fetched_at DESC) AS fetch_rank
    FROM genome_metadata
)
WHERE fetch_rank = 1
