WITH shown AS (SELECT * FROM ${shown_columns} WHERE is_latest),
unmet AS (
    SELECT query_requests.*, column_name
    FROM query_requests
    JOIN catalog_columns USING (table_name)
    ANTI JOIN shown USING (principal_name, table_name, column_name)
    WHERE list_contains(column_names, column_name)
    UNION ALL
    SELECT *, '*'
    FROM query_requests
    SEMI JOIN catalog_columns USING (table_name)
    ANTI JOIN shown USING (principal_name, table_name)
    WHERE coalesce(len(column_names), 0) = 0
)
SELECT
    principal_name, table_name, column_name,
    count(DISTINCT request_id) AS n_requests,
    max(requested_at) AS last_requested_at
FROM unmet
WHERE principal_name IS NOT NULL
GROUP BY ALL
