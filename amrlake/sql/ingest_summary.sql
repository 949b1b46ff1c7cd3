SELECT p.name, count(r.id) AS records
FROM pathogens AS p
LEFT JOIN amr_raw AS r ON split_part(r.snapshot_file, '_amr_', 1) = p.short_name
GROUP BY p.name
UNION ALL
SELECT 'Total', count(*)
FROM amr_raw AS r
JOIN pathogens AS p ON split_part(r.snapshot_file, '_amr_', 1) = p.short_name
