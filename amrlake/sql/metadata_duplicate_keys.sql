SELECT
    genome_id,
    count(*) AS rows,
    count(DISTINCT (genome_id, isolation_country, host_name, host_group, host_common_name,
                    collection_date, genome_quality, genome_status, sequencing_status)) AS versions,
    count(DISTINCT isolation_country) AS countries
FROM genome_metadata
GROUP BY genome_id
HAVING count(*) >= 2
