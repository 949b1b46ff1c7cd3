SELECT laboratory_typing_method, count(*) AS n, count(DISTINCT organism) AS organisms_covered
FROM records
WHERE laboratory_typing_method IS NOT NULL
GROUP BY laboratory_typing_method
