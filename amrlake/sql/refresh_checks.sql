WITH dimension AS (
    SELECT * FROM latest_meta WHERE genome_id IN (SELECT genome_id FROM records WHERE genome_id IS NOT NULL)
),
files AS (
    SELECT snapshot_file, count(*) AS raw_records, count(*) FILTER (evidence = 'Laboratory Method') AS lab_records
    FROM amr_raw
    GROUP BY ROLLUP (snapshot_file)
),
sources AS (
    SELECT CASE WHEN grouping(p.name) = 1 THEN 'Total' ELSE p.name END AS name, count(r.id) AS records
    FROM pathogens AS p
    LEFT JOIN amr_raw AS r ON split_part(r.snapshot_file, '_amr_', 1) = p.short_name
    GROUP BY ROLLUP (p.name)
),
empty_fields AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM records) ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
isolates AS (SELECT count(DISTINCT genome_id) AS n FROM records),
covered AS (SELECT count(*) AS total_rows, count(isolation_country) AS with_country FROM enriched)
SELECT 'ingest_summary' AS check_name, 'records' AS measure, name AS subject, CAST(records AS DOUBLE) AS value FROM sources
UNION ALL SELECT 'file_yield', 'raw_records', snapshot_file, raw_records FROM files
UNION ALL SELECT 'file_yield', 'lab_records', snapshot_file, lab_records FROM files
UNION ALL SELECT 'null_profile', 'null_count', column_name, null_count FROM empty_fields
UNION ALL SELECT 'null_profile', 'total_rows', column_name, (SELECT count(*) FROM records) FROM empty_fields
UNION ALL SELECT 'load_check', 'n', organism, count(*) FROM records GROUP BY ROLLUP (organism)
UNION ALL SELECT 'enrichment_plan', 'unique_ids', NULL, n FROM isolates
UNION ALL SELECT 'enrichment_plan', 'batches', NULL, ceil(n / 200) FROM isolates
UNION ALL SELECT 'metadata_coverage', 'metadata_rows', NULL, count(*) FROM dimension
UNION ALL SELECT 'metadata_coverage', 'with_country', NULL, count(isolation_country) FROM dimension
UNION ALL SELECT 'metadata_coverage', 'unique_countries', NULL, count(DISTINCT isolation_country) FROM dimension
UNION ALL (
    SELECT 'top_metadata_countries', 'n', isolation_country, count(*)
    FROM dimension
    WHERE isolation_country IS NOT NULL
    GROUP BY isolation_country
    ORDER BY count(*) DESC, isolation_country
    LIMIT 10
)
UNION ALL SELECT 'enrichment_coverage', 'total_rows', NULL, total_rows FROM covered
UNION ALL SELECT 'enrichment_coverage', 'with_country', NULL, with_country FROM covered
UNION ALL SELECT 'enrichment_coverage', 'pct_with_country', NULL,
    CASE WHEN total_rows = 0 THEN 0 ELSE round_even(100.0 * with_country / total_rows * 10, 0) / 10 END
FROM covered
UNION ALL (
    SELECT 'top_record_countries', 'n', isolation_country, count(*)
    FROM enriched
    WHERE isolation_country IS NOT NULL
    GROUP BY isolation_country
    ORDER BY count(*) DESC, isolation_country
    LIMIT 15
)
