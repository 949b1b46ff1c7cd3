SELECT organism, antibiotic, measurement_sign, measurement_unit, count(*) AS records,
       count(measurement_value) AS with_value
FROM records
GROUP BY organism, antibiotic, measurement_sign, measurement_unit
