SELECT organism, count(*) AS n FROM records GROUP BY ROLLUP (organism)
