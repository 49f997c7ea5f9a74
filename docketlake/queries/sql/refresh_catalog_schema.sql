SELECT
    column_name, is_partition_key,
    CASE
        WHEN registered.data_type IS NULL THEN 'added'
        WHEN found.data_type IS NULL THEN 'missing'
        WHEN registered.data_type <> found.data_type THEN 'retyped'
        ELSE 'unchanged'
    END AS change_kind,
    registered.data_type AS old_type,
    found.data_type AS found_type,
    coalesce(found.data_type, registered.data_type) AS new_type
FROM (FROM catalog_columns WHERE table_name = 'filings') AS registered
FULL JOIN ${crawled_columns} AS found USING (column_name, is_partition_key)
