SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (reason <> 'valid') AS n_invalid,
    n_invalid / n_rows AS invalid_share
FROM ${checked}
GROUP BY 1
