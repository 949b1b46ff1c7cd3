SELECT
    isolation_country,
    sum(records)::BIGINT AS total_records,
    '<b>' || isolation_country || '</b>'
        || string_agg('<br>  ' || organism || ': ' || format('{:,}', records), '' ORDER BY records DESC, organism) AS hover
FROM (
    SELECT isolation_country, organism, count(*) AS records
    FROM enriched
    WHERE year_inserted BETWEEN 2000 AND 2026 AND isolation_country IS NOT NULL
    GROUP BY isolation_country, organism
)
GROUP BY isolation_country
