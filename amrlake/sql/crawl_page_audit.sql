WITH last_step AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY step DESC) = 1
),
crawls AS (
    SELECT crawl_id, count(DISTINCT cursor) AS pages_recorded FROM api_pages GROUP BY crawl_id
)
SELECT
    c.crawl_id,
    c.pages_recorded,
    (SELECT count(*) FROM walk AS w WHERE w.crawl_id = c.crawl_id) AS pages_visited,
    CASE
        WHEN l.crawl_id IS NULL THEN 'unknown_cursor'
        WHEN l.status <> 200 THEN 'failed'
        WHEN l.n = 0 THEN 'empty'
        WHEN l.next_cursor IS NULL THEN 'no_header'
        WHEN l.next_cursor = l.cursor THEN 'same_cursor'
        WHEN l.next_cursor = l.prev THEN 'previous_cursor'
        WHEN list_contains(l.seen, l.next_cursor) THEN 'revisit'
        ELSE 'unknown_cursor'
    END AS stop_reason
FROM crawls AS c
LEFT JOIN last_step AS l USING (crawl_id)
