WITH audited (lake_zone, column_name) AS (
    SELECT 'raw', unnest([
        'company', 'cik', 'form_type', 'filing_date', 'accession_number', 'primary_document',
        'filing_year'
    ])
    UNION ALL SELECT 'curated', unnest([
        'company', 'company_standardised', 'form_type', 'primary_document', 'accession_number',
        'cik_masked'
    ])
    UNION ALL SELECT 'refined', 'company_standardised'
),
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_id
    FROM (
        SELECT 'raw' AS lake_zone, column_name, text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM filings)
        UNPIVOT (text FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'curated', column_name, text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM ${curated})
        UNPIVOT (text FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'refined', 'company_standardised', company_standardised FROM ${company_years}
    )
    SEMI JOIN audited USING (lake_zone, column_name)
),
matching AS (SELECT DISTINCT text_id FROM ${matches_in_texts})
SELECT
    lake_zone, column_name,
    count(text) AS n_cells,
    count(matching.text_id) AS n_matching,
    column_name IN ('cik', 'cik_masked', 'accession_number') AS is_identifier,
    (lake_zone <> 'raw' AND (n_matching > 0 OR column_name = 'cik'))
        OR (lake_zone = 'refined' AND is_identifier) AS violation
FROM audited LEFT JOIN texts USING (lake_zone, column_name) LEFT JOIN matching USING (text_id)
GROUP BY lake_zone, column_name
