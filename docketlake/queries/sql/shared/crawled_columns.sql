-- The columns and partition keys of the raw table's files.
WITH cells AS (
    SELECT version_id, record_no, unnest(header) AS column_name, unnest(cells) AS cell
    FROM ${raw_csv_records}
    WHERE is_data_file AND len(cells) = len(header)
),
filled AS (SELECT *, CASE WHEN record_no > 0 AND cell <> '' THEN cell END AS value FROM cells)
SELECT
    column_name,
    false AS is_partition_key,
    CASE
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(value IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(DISTINCT version_id) AS n_objects
FROM filled
GROUP BY column_name
UNION ALL
SELECT
    unnest(['ingest_year', 'ingest_month']), true, 'string',
    (SELECT count(*) FROM ${live} WHERE lake_zone = 'raw' AND is_data_file)
