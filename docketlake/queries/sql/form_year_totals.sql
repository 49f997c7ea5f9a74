SELECT
    CASE grouping(year, form_type)
        WHEN 0 THEN 'year_form' WHEN 1 THEN 'year' WHEN 2 THEN 'form' ELSE 'all'
    END AS grain,
    year, form_type,
    count(*) AS total_filings,
    count(DISTINCT company_standardised) AS unique_filers
FROM ${curated}
GROUP BY CUBE (year, form_type)
HAVING count(*) > 0
