SELECT
    company_standardised,
    year + 1 AS gap_start,
    lead(year) OVER (PARTITION BY company_standardised ORDER BY year) - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_years
FROM (SELECT DISTINCT company_standardised, year FROM ${curated} WHERE form_type = '10-K')
QUALIFY n_years > 0
