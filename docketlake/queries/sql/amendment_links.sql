WITH reports AS (
    SELECT DISTINCT company_standardised, accession_number, filing_date, form_type
    FROM ${curated}
    WHERE accession_number <> ''
)
SELECT
    amendment.* EXCLUDE (form_type),
    original.accession_number AS original_accession,
    original.filing_date AS original_date,
    (amendment.filing_date - original.filing_date)::INT AS days_after
FROM (FROM reports WHERE form_type = '10-K/A') AS amendment
LEFT JOIN (FROM reports WHERE form_type = '10-K') AS original
    ON original.company_standardised = amendment.company_standardised
    AND original.accession_number <> amendment.accession_number
    AND original.filing_date <= amendment.filing_date
QUALIFY row_number() OVER (
    PARTITION BY amendment.company_standardised, amendment.accession_number, amendment.filing_date
    ORDER BY original.filing_date DESC, original.accession_number DESC
) = 1
