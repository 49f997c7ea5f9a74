WITH months AS (SELECT year, month, count(*) AS n FROM ${curated} GROUP BY ALL),
requests AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(n), 0) FROM months
            WHERE year = coalesce(filter_year, year) AND month = coalesce(filter_month, month)
        ) AS n_read
    FROM (SELECT DISTINCT * FROM query_requests WHERE table_name = 'curated_filings')
)
SELECT
    principal_name,
    count(*) AS n_requests,
    count(*) FILTER (filter_year IS NULL AND filter_month IS NULL) AS n_full_scans,
    sum(n_read)::BIGINT AS rows_read,
    1 - sum(n_read) / (count(*) * (SELECT sum(n) FROM months)) AS saved_share
FROM requests
GROUP BY principal_name
