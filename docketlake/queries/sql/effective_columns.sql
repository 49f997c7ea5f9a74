SELECT principal_name, table_name, column_name, column_ord, event_at AS granted_at
FROM ${shown_columns}
WHERE is_latest
