WITH RECURSIVE tested AS (
    SELECT genome_id, organism, isolation_country, antibiotic, mic,
        CASE WHEN regexp_matches(collection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(substr(collection_date, 1, 10) AS DATE) END AS collected
    FROM isolate_mics
    WHERE mic > 0 AND isolation_country <> ''
),
links AS (
    SELECT a.genome_id AS node, b.genome_id AS other
    FROM tested AS a
    JOIN tested AS b USING (organism, isolation_country, antibiotic)
    WHERE a.genome_id <> b.genome_id AND abs(a.collected - b.collected) <= 30
    GROUP BY a.genome_id, b.genome_id
    HAVING count(*) >= 3 AND bool_and(greatest(a.mic, b.mic) <= CAST(2.1 AS DOUBLE) * least(a.mic, b.mic))
),
reach AS (
    SELECT node, other FROM links
    UNION
    SELECT r.node, l.other FROM reach AS r JOIN links AS l ON l.node = r.other
)
SELECT
    g.genome_id, g.group_id, g.isolates, t.organism, t.isolation_country, t.collected
FROM (SELECT node AS genome_id, min(other) AS group_id, count(*) AS isolates FROM reach GROUP BY node) AS g
JOIN (SELECT DISTINCT genome_id, organism, isolation_country, collected FROM tested) AS t USING (genome_id)
