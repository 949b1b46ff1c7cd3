WITH firsts AS (
    SELECT id, min(fetch_day) AS first_day FROM labelled_raw GROUP BY id
)
SELECT
    l.fetch_day,
    l.organism,
    count(*) AS records,
    count(DISTINCT l.id) FILTER (WHERE l.fetch_day = f.first_day) AS new_ids
FROM labelled_raw AS l
JOIN firsts AS f USING (id)
WHERE l.evidence = 'Laboratory Method'
GROUP BY l.fetch_day, l.organism
