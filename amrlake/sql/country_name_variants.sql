SELECT form, count(DISTINCT isolation_country) AS spellings, count(*) AS rows
FROM (
    SELECT isolation_country, strip_accents(lower(trim(isolation_country))) AS form
    FROM genome_metadata
    WHERE isolation_country IS NOT NULL
)
GROUP BY form
HAVING count(DISTINCT isolation_country) >= 2
