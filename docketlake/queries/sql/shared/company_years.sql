-- The company-year rollup of the curated table.
SELECT
    company_standardised,
    filing_year,
    count(*) AS total_filings,
    min(filing_date) AS first_filing,
    max(filing_date) AS most_recent_filing
FROM ${curated}
GROUP BY ALL
