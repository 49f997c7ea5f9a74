SELECT
    fetched_at::DATE AS fetch_date,
    batch_id,
    count(*) AS n_rows,
    count(DISTINCT record_id) AS n_records,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM filings
GROUP BY ALL
