SELECT
    snapshot_file,
    count(*) AS rows,
    count(*) FILTER (WHERE y IS NULL) AS no_year,
    count(*) FILTER (WHERE y <= snap - 2) AS late,
    count(*) FILTER (WHERE y > snap) AS future
FROM (
    SELECT
        snapshot_file,
        CASE WHEN regexp_full_match(substr(date_inserted, 1, 4), '[0-9]+') THEN CAST(substr(date_inserted, 1, 4) AS INTEGER) END AS y,
        TRY_CAST(substr(regexp_extract(snapshot_file, '_amr_([0-9]{8})[.]json$', 1), 1, 4) AS INTEGER) AS snap
    FROM amr_raw
    WHERE evidence = 'Laboratory Method'
)
GROUP BY snapshot_file
