SELECT
    snapshot_file,
    count(*) AS raw_records,
    count(*) FILTER (WHERE evidence = 'Laboratory Method') AS lab_records
FROM amr_raw
GROUP BY ROLLUP (snapshot_file)
