SELECT company_standardised, year, count(*) AS filing_count, count(DISTINCT form_type) AS form_types
FROM ${curated}
GROUP BY ALL
ORDER BY year DESC, company_standardised
