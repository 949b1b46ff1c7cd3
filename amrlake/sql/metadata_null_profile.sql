SELECT n.column_name, n.null_count, e.empty_count, (SELECT count(*) FROM genome_metadata) AS total_rows
FROM (
    UNPIVOT (
        SELECT
            count(*) FILTER (WHERE genome_id IS NULL) AS genome_id,
            count(*) FILTER (WHERE isolation_country IS NULL) AS isolation_country,
            count(*) FILTER (WHERE host_name IS NULL) AS host_name,
            count(*) FILTER (WHERE host_group IS NULL) AS host_group,
            count(*) FILTER (WHERE host_common_name IS NULL) AS host_common_name,
            count(*) FILTER (WHERE collection_date IS NULL) AS collection_date,
            count(*) FILTER (WHERE genome_quality IS NULL) AS genome_quality,
            count(*) FILTER (WHERE genome_status IS NULL) AS genome_status,
            count(*) FILTER (WHERE sequencing_status IS NULL) AS sequencing_status,
            count(*) FILTER (WHERE fetched_at IS NULL) AS fetched_at
        FROM genome_metadata
    )
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
) AS n
JOIN (
    UNPIVOT (
        SELECT
            count(*) FILTER (WHERE regexp_full_match(genome_id, '\s*')) AS genome_id,
            count(*) FILTER (WHERE regexp_full_match(isolation_country, '\s*')) AS isolation_country,
            count(*) FILTER (WHERE regexp_full_match(host_name, '\s*')) AS host_name,
            count(*) FILTER (WHERE regexp_full_match(host_group, '\s*')) AS host_group,
            count(*) FILTER (WHERE regexp_full_match(host_common_name, '\s*')) AS host_common_name,
            count(*) FILTER (WHERE regexp_full_match(collection_date, '\s*')) AS collection_date,
            count(*) FILTER (WHERE regexp_full_match(genome_quality, '\s*')) AS genome_quality,
            count(*) FILTER (WHERE regexp_full_match(genome_status, '\s*')) AS genome_status,
            count(*) FILTER (WHERE regexp_full_match(sequencing_status, '\s*')) AS sequencing_status,
            0 AS fetched_at
        FROM genome_metadata
    )
    ON COLUMNS(*) INTO NAME column_name VALUE empty_count
) AS e USING (column_name)
