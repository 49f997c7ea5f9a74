-- Every fetched record with the reason of its first failed check.
SELECT
    *,
    CASE
        WHEN coalesce(company, '') = '' THEN 'Missing or empty field: company'
        WHEN coalesce(cik, '') = '' THEN 'Missing or empty field: cik'
        WHEN coalesce(form_type, '') = '' THEN 'Missing or empty field: form_type'
        WHEN coalesce(filing_date, '') = '' THEN 'Missing or empty field: filing_date'
        WHEN coalesce(accession_number, '') = '' THEN 'Missing or empty field: accession_number'
        WHEN filed_on IS NULL THEN 'Invalid date format: ' || filing_date
        WHEN accession_number NOT LIKE '%-%' THEN 'Malformed accession number: ' || accession_number
        ELSE 'valid'
    END AS reason
FROM ${dated}
