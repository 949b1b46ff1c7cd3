SELECT
    record_id, genome_id, organism, antibiotic, measurement, measurement_sign,
    measurement_value, measurement_unit, laboratory_typing_method, year_inserted,
    NULL::VARCHAR AS isolation_country, NULL::VARCHAR AS host_name, NULL::VARCHAR AS host_group,
    NULL::VARCHAR AS collection_date, NULL::VARCHAR AS genome_quality
FROM records
