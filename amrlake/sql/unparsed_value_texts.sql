SELECT measurement_value, count(*) AS rows, count(DISTINCT id) AS records
FROM amr_raw
WHERE evidence = 'Laboratory Method'
  AND measurement_value IS NOT NULL
  AND NOT regexp_full_match(trim(measurement_value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY measurement_value
