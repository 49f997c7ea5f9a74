WITH states AS (
    SELECT
        principal_name, table_name, column_name, event_at,
        last(
            event_kind = 'grant' AND (
                column_names IS NULL OR list_contains(column_names, column_name) OR is_partition_key
            )
            ORDER BY event_id
        ) AS readable
    FROM ${select_events} JOIN catalog_columns USING (table_name)
    WHERE column_name IN ('cik', 'cik_masked', 'accession_number')
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY readable <> lag(readable, 1, false) OVER (
        PARTITION BY principal_name, table_name, column_name ORDER BY event_at
    )
)
SELECT
    principal_name, table_name, column_name,
    event_at AS access_from,
    lead(event_at) OVER (PARTITION BY principal_name, table_name, column_name ORDER BY event_at)
        AS access_to
FROM changes
QUALIFY readable
