SELECT
    record_id, company, cik, form_type, filing_date, accession_number, primary_document, filing_year
FROM ${valid}
WHERE from_first = 1
