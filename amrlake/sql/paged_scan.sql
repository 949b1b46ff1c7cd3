WITH taken AS (
    SELECT w.crawl_id, w.cursor, w.body
    FROM walk AS w
    JOIN (SELECT DISTINCT crawl_id, taxon_id FROM api_pages WHERE cursor = '*') AS c USING (crawl_id)
    WHERE w.taken AND c.taxon_id IN (SELECT taxon_id FROM pathogens)
),
elements AS (
    SELECT
        crawl_id,
        cursor,
        CASE
            WHEN starts_with(ltrim(body, E' \n\t\r'), '[') THEN json_extract(body, '$[*]')
            ELSE coalesce(json_extract(body, '$.data[*]'), [])
        END AS items
    FROM taken
),
records AS (
    SELECT crawl_id, cursor, CAST(i - 1 AS INTEGER) AS position, items[i] AS e
    FROM elements, range(1, len(items) + 1) AS t(i)
)
SELECT
    crawl_id,
    cursor,
    position,
    CASE json_type(e, '$.id') WHEN 'VARCHAR' THEN e ->> '$.id' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.id')::VARCHAR END AS id,
    CASE json_type(e, '$.genome_id') WHEN 'VARCHAR' THEN e ->> '$.genome_id' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.genome_id')::VARCHAR END AS genome_id,
    CASE json_type(e, '$.genome_name') WHEN 'VARCHAR' THEN e ->> '$.genome_name' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.genome_name')::VARCHAR END AS genome_name,
    CASE json_type(e, '$.taxon_id') WHEN 'VARCHAR' THEN e ->> '$.taxon_id' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.taxon_id')::VARCHAR END AS taxon_id,
    CASE json_type(e, '$.antibiotic') WHEN 'VARCHAR' THEN e ->> '$.antibiotic' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.antibiotic')::VARCHAR END AS antibiotic,
    CASE json_type(e, '$.measurement') WHEN 'VARCHAR' THEN e ->> '$.measurement' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.measurement')::VARCHAR END AS measurement,
    CASE json_type(e, '$.measurement_sign') WHEN 'VARCHAR' THEN e ->> '$.measurement_sign' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.measurement_sign')::VARCHAR END AS measurement_sign,
    CASE json_type(e, '$.measurement_value') WHEN 'VARCHAR' THEN e ->> '$.measurement_value' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.measurement_value')::VARCHAR END AS measurement_value,
    CASE json_type(e, '$.measurement_unit') WHEN 'VARCHAR' THEN e ->> '$.measurement_unit' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.measurement_unit')::VARCHAR END AS measurement_unit,
    CASE json_type(e, '$.laboratory_typing_method') WHEN 'VARCHAR' THEN e ->> '$.laboratory_typing_method' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.laboratory_typing_method')::VARCHAR END AS laboratory_typing_method,
    CASE json_type(e, '$.evidence') WHEN 'VARCHAR' THEN e ->> '$.evidence' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.evidence')::VARCHAR END AS evidence,
    CASE json_type(e, '$.pmid') WHEN 'VARCHAR' THEN e ->> '$.pmid' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.pmid')::VARCHAR END AS pmid,
    CASE json_type(e, '$.date_inserted') WHEN 'VARCHAR' THEN e ->> '$.date_inserted' WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.date_inserted')::VARCHAR END AS date_inserted
FROM records
