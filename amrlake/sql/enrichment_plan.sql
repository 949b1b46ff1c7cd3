SELECT count(DISTINCT genome_id) AS unique_ids, ceil(count(DISTINCT genome_id) / 200)::BIGINT AS batches
FROM records
