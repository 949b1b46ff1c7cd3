-- Laboratory rows of SOURCE normalized into the record table's columns.
SELECT
    r.id AS record_id,
    r.genome_id,
    r.genome_name,
    t.taxon AS taxon_id,
    r.antibiotic,
    r.measurement,
    r.measurement_sign,
    CASE
        WHEN regexp_full_match(trim(r.measurement_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(r.measurement_value, ' ') AS DOUBLE)
    END AS measurement_value,
    r.measurement_unit,
    r.laboratory_typing_method,
    r.evidence,
    CASE
        WHEN starts_with(ltrim(r.pmid), '[') THEN array_to_string(TRY(json_transform(r.pmid, '["VARCHAR"]')), ';')
        WHEN r.pmid = '' OR r.pmid = '0' THEN NULL
        ELSE r.pmid
    END AS pmid,
    r.date_inserted,
    coalesce(p.name, 'Unknown') AS organism,
    CASE
        WHEN regexp_full_match(substr(r.date_inserted, 1, 4), '[0-9]+') THEN CAST(substr(r.date_inserted, 1, 4) AS INTEGER)
    END AS year_inserted
FROM SOURCE AS r
CROSS JOIN LATERAL (
    SELECT TRY_CAST(trunc(CASE
        WHEN regexp_full_match(trim(r.taxon_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(trim(r.taxon_id, ' ') AS DOUBLE)
    END) AS BIGINT) AS taxon
) AS t
LEFT JOIN pathogens AS p ON p.taxon_id = t.taxon
WHERE r.evidence = 'Laboratory Method'
