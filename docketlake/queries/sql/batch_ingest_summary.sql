WITH placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY reason, accession_number ORDER BY fetched_at, record_id
        ) AS place
    FROM ${checked}
)
SELECT
    batch_id,
    count(*) AS n_rows,
    count(*) FILTER (reason LIKE 'Missing%') AS n_missing_field,
    count(*) FILTER (reason LIKE 'Invalid%') AS n_bad_date,
    count(*) FILTER (reason LIKE 'Malformed%') AS n_bad_accession,
    count(*) FILTER (reason = 'valid' AND place = 1) AS n_saved,
    count(*) FILTER (reason = 'valid' AND place > 1) AS n_duplicate
FROM placed
GROUP BY ALL
