-- Each isolate's median MIC per antibiotic, with the isolate's organism and latest metadata.
SELECT
    genome_id,
    min(p.organism) OVER (PARTITION BY genome_id) AS organism,
    p.antibiotic,
    p.mic,
    m.isolation_country,
    m.collection_date
FROM (
    SELECT genome_id, antibiotic, min(organism) AS organism, median(measurement_value) AS mic
    FROM records
    WHERE genome_id IS NOT NULL AND antibiotic IS NOT NULL AND measurement_value IS NOT NULL
    GROUP BY genome_id, antibiotic
) AS p
LEFT JOIN latest_meta AS m USING (genome_id)
