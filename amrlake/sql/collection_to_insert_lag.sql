SELECT organism, CAST(year_inserted - CAST(substr(collection_date, 1, 4) AS INTEGER) AS INTEGER) AS lag_years,
       count(*) AS records
FROM enriched
WHERE year_inserted IS NOT NULL AND regexp_full_match(substr(collection_date, 1, 4), '[0-9]{4}')
GROUP BY ALL
