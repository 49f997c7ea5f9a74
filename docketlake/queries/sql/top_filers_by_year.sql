SELECT
    year,
    (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, company_standardised))::INT
        AS filer_rank,
    company_standardised,
    count(*) AS total_filings,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share
FROM ${curated}
GROUP BY year, company_standardised
QUALIFY filer_rank <= 10
