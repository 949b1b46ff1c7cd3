SELECT * EXCLUDE (sample_rank)
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY taxon_id ORDER BY genome_id ASC NULLS LAST, record_id) AS sample_rank
    FROM latest_records
    WHERE taxon_id IN (SELECT taxon_id FROM pathogens)
)
WHERE sample_rank <= 5000
