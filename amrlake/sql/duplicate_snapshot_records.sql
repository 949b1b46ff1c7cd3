SELECT
    id,
    count(DISTINCT snapshot_file) AS files,
    count(*) AS rows,
    count(DISTINCT (id, genome_id, genome_name, taxon_id, antibiotic, measurement, measurement_sign,
                    measurement_value, measurement_unit, laboratory_typing_method, evidence, pmid,
                    date_inserted)) > 1 AS changed
FROM amr_raw
GROUP BY id
HAVING count(DISTINCT snapshot_file) >= 2
