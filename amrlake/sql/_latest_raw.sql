-- Each raw id's latest version: latest snapshot day in the file name, then latest fetch.
SELECT * EXCLUDE (version_rank)
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY id
            ORDER BY regexp_extract(snapshot_file, '_amr_([0-9]{8})[.]json$', 1) DESC, fetched_at DESC
        ) AS version_rank
    FROM amr_raw
)
WHERE version_rank = 1
