WITH landed AS (
    SELECT
        printf('%04d', year(filed_on)) AS ingest_year,
        printf('%02d', month(filed_on)) AS ingest_month,
        accession_number,
        batch_id = (SELECT max(batch_id) FROM filings) AS is_latest
    FROM ${dated}
    WHERE filed_on IS NOT NULL
),
kept AS (
    SELECT *, bool_or(is_latest) OVER (PARTITION BY ingest_year, ingest_month) AS reloaded
    FROM landed
    QUALIFY is_latest = reloaded
)
SELECT
    ingest_year, ingest_month,
    count(*) AS n_rows,
    count(DISTINCT nullif(accession_number, '')) AS n_accessions,
    reloaded
FROM kept
GROUP BY ALL
