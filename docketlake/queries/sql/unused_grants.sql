WITH usage AS (
    SELECT
        shown.principal_name, shown.table_name, event_at AS granted_at, column_name, column_ord,
        count(DISTINCT request_id) AS n_requests,
        count(request_id) FILTER (
            request.column_names IS NULL OR list_contains(request.column_names, column_name)
        ) AS n_uses
    FROM ${shown_columns} AS shown
    LEFT JOIN query_requests AS request
        ON request.principal_name = shown.principal_name AND request.table_name = shown.table_name
        AND requested_at >= event_at
    WHERE is_latest AND NOT is_partition_key
    GROUP BY ALL
)
SELECT
    principal_name, table_name, granted_at, n_requests,
    string_agg(column_name, ',' ORDER BY column_ord, column_name) AS unused_columns
FROM usage
WHERE n_uses = 0
GROUP BY ALL
