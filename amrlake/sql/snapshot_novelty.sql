WITH days AS (
    SELECT id, snapshot_file, regexp_extract(snapshot_file, '_amr_([0-9]{8})[.]json$', 1) AS day, count(*) AS n
    FROM amr_raw
    GROUP BY id, snapshot_file
),
firsts AS (SELECT id, min(day) AS first_day FROM days GROUP BY id)
SELECT
    d.snapshot_file,
    sum(d.n)::BIGINT AS rows,
    count(*) AS distinct_ids,
    count(*) FILTER (WHERE d.day = f.first_day) AS new_ids,
    count(*) FILTER (WHERE d.day <> f.first_day) AS seen_ids
FROM days AS d
JOIN firsts AS f USING (id)
GROUP BY d.snapshot_file
