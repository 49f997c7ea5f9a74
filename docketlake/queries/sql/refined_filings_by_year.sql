SELECT filing_year, count(*) AS total_filings, count(DISTINCT company_standardised) AS unique_filers
FROM ${curated}
GROUP BY ALL
ORDER BY filing_year NULLS LAST
