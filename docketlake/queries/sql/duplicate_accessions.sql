SELECT
    accession_number,
    count(*) - 1 AS n_skipped,
    min(record_id) FILTER (from_first = 1) AS kept_record_id,
    count(DISTINCT bare_cik) AS n_filers,
    count(DISTINCT batch_id) AS n_batches
FROM ${valid}
GROUP BY ALL
HAVING count(*) > 1
