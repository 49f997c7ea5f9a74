WITH names AS (
    SELECT unnest([
        'company', 'cik', 'form_type', 'filing_date', 'accession_number', 'primary_document',
        'filing_year'
    ]) AS column_name
),
cells AS (
    FROM filings UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, batch_id, fetched_at)))
    )
)
SELECT
    column_name,
    count(record_id) AS n_rows,
    count(record_id) - count(value) AS n_null,
    count(*) FILTER (value = '') AS n_empty,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_outer_space,
    count(DISTINCT value) AS n_distinct,
    max(length(value))::INT AS max_length
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
