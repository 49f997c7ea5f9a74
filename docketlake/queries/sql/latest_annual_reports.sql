SELECT
    company_standardised,
    (row_number() OVER (
        PARTITION BY company_standardised ORDER BY max(filing_date) DESC, accession_number DESC
    ))::INT AS report_rank,
    accession_number,
    max(filing_date) AS filing_date
FROM ${curated}
WHERE form_type = '10-K' AND accession_number <> ''
GROUP BY company_standardised, accession_number
QUALIFY report_rank <= 10
