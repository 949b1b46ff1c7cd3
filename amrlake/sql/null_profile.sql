SELECT column_name, null_count, (SELECT count(*) FROM records) AS total_rows
FROM (
    UNPIVOT (
        SELECT
            count(*) FILTER (WHERE record_id IS NULL) AS record_id,
            count(*) FILTER (WHERE genome_id IS NULL) AS genome_id,
            count(*) FILTER (WHERE genome_name IS NULL) AS genome_name,
            count(*) FILTER (WHERE taxon_id IS NULL) AS taxon_id,
            count(*) FILTER (WHERE antibiotic IS NULL) AS antibiotic,
            count(*) FILTER (WHERE measurement IS NULL) AS measurement,
            count(*) FILTER (WHERE measurement_sign IS NULL) AS measurement_sign,
            count(*) FILTER (WHERE measurement_value IS NULL) AS measurement_value,
            count(*) FILTER (WHERE measurement_unit IS NULL) AS measurement_unit,
            count(*) FILTER (WHERE laboratory_typing_method IS NULL) AS laboratory_typing_method,
            count(*) FILTER (WHERE evidence IS NULL) AS evidence,
            count(*) FILTER (WHERE pmid IS NULL) AS pmid,
            count(*) FILTER (WHERE date_inserted IS NULL) AS date_inserted,
            count(*) FILTER (WHERE organism IS NULL) AS organism,
            count(*) FILTER (WHERE year_inserted IS NULL) AS year_inserted
        FROM records
    )
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
