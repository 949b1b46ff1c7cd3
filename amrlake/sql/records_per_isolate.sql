SELECT n AS records_per_isolate, count(*) AS isolates, min(genome_id) AS top_isolate
FROM (SELECT genome_id, count(*) AS n FROM records WHERE genome_id IS NOT NULL GROUP BY genome_id)
GROUP BY n
