WITH marked AS (
    SELECT
        *,
        requested_at - INTERVAL 30 MINUTE
            > lag(requested_at) OVER (PARTITION BY principal_name ORDER BY requested_at) AS is_start
    FROM (SELECT DISTINCT * FROM query_requests WHERE principal_name IS NOT NULL)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_start) OVER (
            PARTITION BY principal_name ORDER BY requested_at
        ) AS number
    FROM marked
)
SELECT
    principal_name,
    min(requested_at) AS session_start,
    max(requested_at) AS session_end,
    count(*) AS n_requests,
    count(*) FILTER (list_has_any(column_names, ['cik', 'cik_masked', 'accession_number']))
        AS n_identifier_requests
FROM numbered
GROUP BY principal_name, number
