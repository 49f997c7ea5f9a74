WITH firsts AS (
    SELECT
        year(filed_on)::INT AS year,
        month(filed_on)::INT AS month,
        batch_id,
        batch_id > min(batch_id) OVER (PARTITION BY year(filed_on), month(filed_on)) AS is_late
    FROM ${valid}
    WHERE from_first = 1
)
SELECT
    year, month,
    count(*) AS n_filings,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id,
    count(*) FILTER (is_late) AS n_late,
    count(DISTINCT batch_id) FILTER (is_late) AS n_reloads
FROM firsts
GROUP BY ALL
