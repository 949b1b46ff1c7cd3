WITH crawl_taxa AS (
    SELECT crawl_id, coalesce(min(taxon_id) FILTER (WHERE cursor = '*'), min(taxon_id)) AS taxon_id
    FROM api_pages GROUP BY crawl_id
),
last_step AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY step DESC) = 1
)
SELECT
    t.crawl_id,
    t.taxon_id,
    p.name AS organism,
    (SELECT count(*) FROM walk AS w WHERE w.crawl_id = t.crawl_id AND w.taken) AS pages,
    coalesce((SELECT sum(w.n) FROM walk AS w WHERE w.crawl_id = t.crawl_id AND w.taken), 0)::BIGINT AS records,
    coalesce(l.status <> 200, false) AS failed
FROM crawl_taxa AS t
JOIN pathogens AS p ON p.taxon_id = t.taxon_id
LEFT JOIN last_step AS l ON l.crawl_id = t.crawl_id
