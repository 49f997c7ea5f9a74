WITH decided AS (
    SELECT request.*, event_id
    FROM query_requests AS request
    LEFT JOIN ${select_events} AS event
        ON event.principal_name = request.principal_name AND event.table_name = request.table_name
        AND event_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_at DESC, event_id DESC) = 1
),
shown AS (SELECT event_id, list(column_name) AS visible FROM ${shown_columns} GROUP BY ALL),
compared AS (
    SELECT *, list_filter(column_names, lambda name: list_contains(visible, name)) AS granted
    FROM decided LEFT JOIN shown USING (event_id)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN (table_name IN (SELECT table_name FROM catalog_columns)) IS NOT TRUE
                THEN 'unknown_table'
            WHEN visible IS NULL THEN 'no_access'
            WHEN len(granted) < len(column_names) THEN 'column_denied'
            ELSE 'allowed'
        END AS decision
    FROM compared
)
SELECT
    request_id, decision,
    if(decision = 'allowed', list_unique(coalesce(column_names, visible)), NULL)::INT AS n_columns,
    if(decision = 'allowed', event_id, NULL) AS grant_event_id
FROM judged
