-- One row per SELECT event and column that it shows.
SELECT *
FROM ${select_events} JOIN catalog_columns USING (table_name)
WHERE event_kind = 'grant'
    AND (column_names IS NULL OR list_contains(column_names, column_name) OR is_partition_key)
