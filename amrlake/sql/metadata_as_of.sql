-- Each delivery of a laboratory record with the metadata fetched last at or before it.
SELECT
    d.record_id, d.snapshot_file, d.delivered_at, m.fetched_at AS metadata_fetched_at,
    d.genome_id, d.organism, d.antibiotic, d.measurement, d.measurement_sign, d.measurement_value, d.measurement_unit,
    d.laboratory_typing_method, d.year_inserted,
    m.isolation_country, m.host_name, m.host_group, m.collection_date, m.genome_quality
FROM delivered_records AS d
ASOF LEFT JOIN (SELECT DISTINCT ON (genome_id, fetched_at) * FROM genome_metadata) AS m
    ON d.genome_id = m.genome_id AND d.delivered_at >= m.fetched_at
