SELECT organism, count(*) AS records, count(DISTINCT genome_id) AS isolates
FROM records AS r
WHERE r.genome_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM genome_metadata AS m WHERE m.genome_id = r.genome_id)
GROUP BY organism
