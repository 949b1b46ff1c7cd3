WITH pages AS (
    SELECT DISTINCT * FROM api_pages WHERE status = 200
),
elements AS (
    SELECT
        page_id,
        CASE
            WHEN starts_with(ltrim(body, E' \n\t\r'), '[') THEN json_extract(body, '$[*]')
            ELSE coalesce(json_extract(body, '$.data[*]'), [])
        END AS items
    FROM pages
),
records AS (
    SELECT page_id, CAST(i - 1 AS INTEGER) AS position, items[i] AS e
    FROM elements, range(1, len(items) + 1) AS t(i)
)
SELECT
    page_id,
    position,
    CASE json_type(e, '$.id') WHEN 'VARCHAR' THEN e ->> '$.id' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.id')::VARCHAR END AS id,
    CASE json_type(e, '$.genome_id') WHEN 'VARCHAR' THEN e ->> '$.genome_id' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.genome_id')::VARCHAR END AS genome_id,
    CASE json_type(e, '$.taxon_id') WHEN 'VARCHAR' THEN e ->> '$.taxon_id' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.taxon_id')::VARCHAR END AS taxon_id,
    CASE json_type(e, '$.antibiotic') WHEN 'VARCHAR' THEN e ->> '$.antibiotic' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.antibiotic')::VARCHAR END AS antibiotic,
    CASE json_type(e, '$.measurement_value') WHEN 'VARCHAR' THEN e ->> '$.measurement_value' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.measurement_value')::VARCHAR END AS measurement_value,
    CASE json_type(e, '$.evidence') WHEN 'VARCHAR' THEN e ->> '$.evidence' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.evidence')::VARCHAR END AS evidence,
    CASE json_type(e, '$.pmid') WHEN 'VARCHAR' THEN e ->> '$.pmid' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.pmid')::VARCHAR END AS pmid,
    CASE json_type(e, '$.date_inserted') WHEN 'VARCHAR' THEN e ->> '$.date_inserted' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.date_inserted')::VARCHAR END AS date_inserted
FROM records
