WITH registered AS (
    SELECT column_name, is_partition_key, coalesce(found.data_type, stale.data_type) AS data_type
    FROM (FROM catalog_columns WHERE table_name = 'filings') AS stale
    FULL JOIN ${crawled_columns} AS found USING (column_name, is_partition_key)
),
records AS (
    FROM ${raw_csv_records} WHERE is_data_file AND record_no > 0 AND len(cells) = len(header)
),
texts AS (
    SELECT
        registered.*,
        nullif(
            CASE
                WHEN is_partition_key
                THEN split_part(split_part(object_path, '/' || column_name || '=', 2), '/', 1)
                ELSE cells[list_position(header, column_name)]
            END,
            ''
        ) AS text
    FROM registered LEFT JOIN records ON true
),
typed AS (
    SELECT *, CASE WHEN data_type = 'bigint' THEN try_cast(text AS BIGINT) END AS number FROM texts
)
SELECT
    column_name, is_partition_key, data_type,
    count(text) AS n_values,
    count(DISTINCT CASE data_type
        WHEN 'bigint' THEN number::VARCHAR
        WHEN 'double' THEN (try_cast(text AS DOUBLE) + 0)::VARCHAR
        ELSE text
    END) AS n_distinct,
    min(number) AS min_integer,
    max(number) AS max_integer
FROM typed
GROUP BY ALL
