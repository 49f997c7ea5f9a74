SELECT company_standardised, form_type, filing_date
FROM ${curated}
WHERE filing_date BETWEEN '2025-02-01' AND '2025-02-28'
