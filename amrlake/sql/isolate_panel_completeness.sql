WITH panel AS (
    SELECT DISTINCT organism, antibiotic FROM drug_panels WHERE panel = 'report'
),
sizes AS (SELECT organism, count(*) AS panel_drugs FROM panel GROUP BY organism),
isolates AS (
    SELECT DISTINCT genome_id, organism FROM records WHERE genome_id IS NOT NULL
),
tested AS (
    SELECT r.genome_id, r.organism, count(DISTINCT r.antibiotic) AS tested
    FROM records AS r
    JOIN panel AS p ON p.organism = r.organism AND p.antibiotic = r.antibiotic
    WHERE r.genome_id IS NOT NULL AND r.measurement_value IS NOT NULL
    GROUP BY r.genome_id, r.organism
)
SELECT i.genome_id, i.organism, s.panel_drugs, coalesce(t.tested, 0) AS tested,
       coalesce(t.tested, 0) = s.panel_drugs AS complete
FROM isolates AS i
JOIN sizes AS s USING (organism)
LEFT JOIN tested AS t USING (genome_id, organism)
