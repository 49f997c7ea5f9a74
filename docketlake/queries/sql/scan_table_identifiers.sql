WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_id
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, fetched_at) FROM filings)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
)
SELECT record_id, column_name, count(*)::INT AS occurrences
FROM ${matches_in_texts} JOIN texts USING (text_id)
GROUP BY ALL
