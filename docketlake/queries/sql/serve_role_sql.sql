WITH curated AS ${curated},
grants AS (
    SELECT
        principal_name,
        list_filter(
            ['company', 'company_standardised', 'form_type', 'filing_date', 'filing_year',
                'primary_document', 'accession_number', 'cik_masked'],
            lambda name: column_names IS NULL OR list_contains(column_names, name)
        ) || ['year', 'month'] AS visible
    FROM ${select_events}
    WHERE is_latest AND event_kind = 'grant' AND table_name = 'curated_filings'
),
statements (statement_name, used, width, height) AS (
    SELECT 'summary', ['company_standardised', 'filing_date'], 4, 1
    UNION ALL SELECT
        'by_company', ['company_standardised', 'year', 'form_type'], 4,
        count(DISTINCT (company_standardised, year))
    FROM curated
    UNION ALL SELECT 'all_rows', [], NULL, count(*) FROM curated
    UNION ALL SELECT 'by_mask', ['company', 'cik_masked'], 1, count(cik_masked) FROM curated
),
attempts AS (SELECT *, unnest(['director', 'analyst', 'crawler']) AS principal_name FROM statements)
SELECT
    principal_name, statement_name,
    if(list_has_all(visible, used), 'ok', 'denied') AS status,
    CASE WHEN status = 'ok' THEN coalesce(width, len(visible))::INT END AS n_columns,
    CASE WHEN status = 'ok' THEN height END AS n_rows
FROM attempts LEFT JOIN grants USING (principal_name)
