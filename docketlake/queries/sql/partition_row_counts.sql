SELECT
    printf('%04d', year(filed_on)) AS ingest_year,
    printf('%02d', month(filed_on)) AS ingest_month,
    count(*) AS n_rows
FROM ${dated}
WHERE filed_on IS NOT NULL
GROUP BY ALL
