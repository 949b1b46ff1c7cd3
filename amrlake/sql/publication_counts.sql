SELECT pmid, count(*) AS records, count(DISTINCT genome_id) AS isolates
FROM (
    SELECT DISTINCT rid, genome_id, pmid
    FROM (
        SELECT row_number() OVER () AS rid, genome_id, unnest(string_split(pmid, ';')) AS pmid
        FROM records
        WHERE pmid IS NOT NULL
    )
    WHERE pmid <> ''
)
GROUP BY pmid
