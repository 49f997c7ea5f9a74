SELECT
    company_ord, page_ord, pos, company, accession_number, outcome,
    CASE
        WHEN outcome = 'duplicate' THEN NULL
        WHEN coalesce(company, '') = '' THEN 'Missing or empty field: company'
        WHEN cik = '' THEN 'Missing or empty field: cik'
        WHEN filing_date = '' THEN 'Missing or empty field: filing_date'
        WHEN accession_number = '' THEN 'Missing or empty field: accession_number'
        WHEN NOT has_date THEN 'Invalid date format: ' || filing_date
        ELSE 'Malformed accession number: ' || accession_number
    END AS reason
FROM ${ingested}
WHERE outcome <> 'saved'
