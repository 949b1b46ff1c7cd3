-- Every raw row with its organism label and fetch day (UTC).
SELECT
    r.*,
    CAST(timezone('UTC', r.fetched_at) AS DATE) AS fetch_day,
    coalesce(p.name, 'Unknown') AS organism
FROM amr_raw AS r
LEFT JOIN pathogens AS p ON p.taxon_id = TRY_CAST(trunc(CASE
    WHEN regexp_full_match(trim(r.taxon_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trim(r.taxon_id, ' ') AS DOUBLE)
END) AS BIGINT)
