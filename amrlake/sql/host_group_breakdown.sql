SELECT host_group, organism, count(*) AS records, count(DISTINCT genome_id) AS isolates
FROM enriched
GROUP BY host_group, organism
