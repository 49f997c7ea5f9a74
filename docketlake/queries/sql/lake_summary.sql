SELECT
    count(*) AS total_filings,
    count(DISTINCT company_standardised) AS unique_companies,
    min(filing_date) AS earliest_filing,
    max(filing_date) AS latest_filing
FROM ${curated}
