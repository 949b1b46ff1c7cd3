-- Every visited page of every crawl's cursor walk from '*', with its step and the cursors seen before.
WITH RECURSIVE
pages AS (
    SELECT
        crawl_id, taxon_id, cursor, status, next_cursor, body,
        coalesce(
            CASE
                WHEN starts_with(ltrim(body, E' \n\t\r'), '[') THEN json_array_length(body)
                ELSE json_array_length(body, '$.data')
            END,
            0
        ) AS n
    FROM (SELECT DISTINCT ON (crawl_id, cursor) * FROM api_pages)
),
steps AS (
    SELECT crawl_id, cursor, 0 AS step, NULL::VARCHAR AS prev, [cursor] AS seen
    FROM pages WHERE cursor = '*'
    UNION ALL
    SELECT w.crawl_id, q.cursor, w.step + 1, w.cursor, list_append(w.seen, q.cursor)
    FROM steps AS w
    JOIN pages AS p ON p.crawl_id = w.crawl_id AND p.cursor = w.cursor
    JOIN pages AS q ON q.crawl_id = w.crawl_id AND q.cursor = p.next_cursor
    WHERE p.status = 200 AND p.n > 0
      AND p.next_cursor <> p.cursor
      AND (w.prev IS NULL OR p.next_cursor <> w.prev)
      AND NOT list_contains(w.seen, p.next_cursor)
)
SELECT
    s.crawl_id, s.cursor, s.step, s.prev, s.seen,
    p.status, p.next_cursor, p.n, p.body,
    p.status = 200 AND p.n > 0 AS taken
FROM steps AS s
JOIN pages AS p USING (crawl_id, cursor)
