SELECT
    r.region,
    i.organism,
    i.antibiotic,
    count(*) FILTER (i.isolation_country IN r.countries) AS isolates_inside,
    median(i.mic) FILTER (i.isolation_country IN r.countries) AS median_inside,
    count(*) FILTER (i.isolation_country NOT IN r.countries) AS isolates_outside,
    median(i.mic) FILTER (i.isolation_country NOT IN r.countries) AS median_outside
FROM isolate_mics AS i, (SELECT region, list(country) AS countries FROM regions GROUP BY region) AS r
WHERE i.isolation_country <> ''
GROUP BY r.region, i.organism, i.antibiotic
HAVING isolates_inside >= 10 AND isolates_outside >= 10
