SELECT
    split_part(snapshot_file, '_amr_', 1) AS short_name,
    evidence,
    count(*) AS rows,
    coalesce(evidence = 'Laboratory Method', false) AS kept
FROM amr_raw
GROUP BY ALL
