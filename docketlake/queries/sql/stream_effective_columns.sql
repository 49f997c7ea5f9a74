SELECT
    event.principal_name, event.table_name, event_id,
    coalesce(string_agg(column_name, ',' ORDER BY column_ord, column_name), '') AS visible_columns
FROM ${select_events} AS event LEFT JOIN ${shown_columns} USING (event_id)
WHERE event.is_latest
GROUP BY ALL
