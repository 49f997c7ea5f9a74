SELECT
    accession_number, company_ord, form_type, filing_date,
    if(accession_number IN (SELECT accession_number FROM filings), 'only_invalid', 'never_fetched')
        AS status
FROM ${source_records} ANTI JOIN ${valid} USING (accession_number)
WHERE accession_number LIKE '%-%'
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY company_ord, page_ord, pos) = 1
