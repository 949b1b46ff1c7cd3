SELECT
    genome_id, isolation_country, host_name, host_group, host_common_name,
    collection_date, genome_quality, genome_status, sequencing_status
FROM latest_meta
WHERE genome_id IN (SELECT genome_id FROM records WHERE genome_id IS NOT NULL)
