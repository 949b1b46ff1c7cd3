WITH considered AS (
    SELECT
        r.*,
        TRY_CAST(trunc(CASE
            WHEN regexp_full_match(trim(r.taxon_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(r.taxon_id, ' ') AS DOUBLE)
        END) AS BIGINT) AS taxon
    FROM amr_raw AS r
    WHERE lower(trim(r.evidence)) = 'laboratory method'
),
flags AS (
    SELECT id, snapshot_file, 'evidence_variant' AS reason, evidence AS value
    FROM considered WHERE evidence <> 'Laboratory Method'
    UNION ALL
    SELECT id, snapshot_file, 'bad_value', measurement_value
    FROM considered
    WHERE measurement_value IS NOT NULL
      AND NOT regexp_full_match(trim(measurement_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    UNION ALL
    SELECT id, snapshot_file, 'bad_taxon', taxon_id
    FROM considered
    WHERE taxon_id IS NOT NULL
      AND NOT regexp_full_match(trim(taxon_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    UNION ALL
    SELECT id, snapshot_file, 'unknown_taxon', taxon_id
    FROM considered
    WHERE taxon IS NOT NULL AND taxon NOT IN (SELECT taxon_id FROM pathogens)
    UNION ALL
    SELECT id, snapshot_file, 'bad_date', date_inserted
    FROM considered
    WHERE date_inserted IS NOT NULL AND NOT regexp_full_match(substr(date_inserted, 1, 4), '[0-9]+')
    UNION ALL
    SELECT id, snapshot_file, 'no_genome', NULL
    FROM considered WHERE genome_id IS NULL
)
SELECT DISTINCT id, snapshot_file, reason, value FROM flags
