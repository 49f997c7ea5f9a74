-- Each filer's first ten annual reports, and what becomes of them.
WITH fetched AS (
    SELECT
        *,
        left(filing_date, 4) AS filing_year,
        regexp_full_match(filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND filing_date NOT LIKE '0000%'
            AND try_strptime(filing_date, '%Y-%m-%d') IS NOT NULL AS has_date,
        coalesce(company <> '' AND cik <> '', false)
            AND has_date
            AND accession_number LIKE '%-%' AS is_valid
    FROM ${source_records}
    WHERE form_type = '10-K'
    QUALIFY row_number() OVER (PARTITION BY company_ord ORDER BY page_ord, pos) <= 10
)
SELECT
    *,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN row_number() OVER (
            PARTITION BY is_valid, accession_number ORDER BY company_ord, page_ord, pos
        ) = 1 THEN 'saved'
        ELSE 'duplicate'
    END AS outcome
FROM fetched
