-- Each SELECT event once, and whether it is the latest of its principal and table.
SELECT
    *,
    row_number() OVER (
        PARTITION BY principal_name, table_name ORDER BY event_at DESC, event_id DESC
    ) = 1 AS is_latest
FROM (SELECT DISTINCT * FROM grant_events WHERE permission = 'SELECT')
