WITH pending AS (
    SELECT * FROM ${live} ANTI JOIN scan_ledger USING (version_id) WHERE lake_zone = 'raw'
),
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_id
    FROM (
        SELECT version_id, content_text AS text, '' AS column_name
        FROM pending
        WHERE object_path NOT LIKE '%.csv'
        UNION ALL
        SELECT version_id, unnest(cells), unnest(header) FROM ${raw_csv_records} WHERE record_no > 0
    )
)
SELECT version_id, object_path, count(*) AS occurrences
FROM ${matches_in_texts} JOIN texts USING (text_id) JOIN pending USING (version_id)
GROUP BY ALL
