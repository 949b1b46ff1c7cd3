WITH tested AS (
    SELECT DISTINCT organism, genome_id, antibiotic
    FROM records
    WHERE genome_id IS NOT NULL AND antibiotic IS NOT NULL
)
SELECT a.organism, a.antibiotic AS antibiotic_a, b.antibiotic AS antibiotic_b, count(*) AS isolates
FROM tested AS a
JOIN tested AS b ON a.organism = b.organism AND a.genome_id = b.genome_id AND a.antibiotic < b.antibiotic
GROUP BY a.organism, a.antibiotic, b.antibiotic
