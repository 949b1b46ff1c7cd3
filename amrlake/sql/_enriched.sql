-- Records left-joined to each isolate's latest metadata.
SELECT
    r.record_id, r.genome_id, r.organism, r.antibiotic, r.measurement, r.measurement_sign,
    r.measurement_value, r.measurement_unit, r.laboratory_typing_method, r.year_inserted,
    m.isolation_country, m.host_name, m.host_group, m.collection_date, m.genome_quality
FROM records AS r
LEFT JOIN latest_meta AS m ON m.genome_id = r.genome_id
