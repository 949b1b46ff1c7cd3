SELECT organism, count(*) AS records, count(DISTINCT genome_id) AS isolates
FROM records
GROUP BY organism
