SELECT genome_id, count(*) AS metadata_rows
FROM genome_metadata AS m
WHERE NOT EXISTS (SELECT 1 FROM records AS r WHERE r.genome_id = m.genome_id)
GROUP BY genome_id
