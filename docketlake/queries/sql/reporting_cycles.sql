WITH days AS (SELECT DISTINCT company_standardised, form_type, filing_date FROM ${curated}),
cycles AS (
    SELECT
        company_standardised, filing_date,
        lag(filing_date) OVER (PARTITION BY company_standardised ORDER BY filing_date)
            AS previous_date
    FROM days
    WHERE form_type = '10-K'
)
SELECT
    *,
    (filing_date - previous_date)::INT AS days_between,
    (
        SELECT count(*) FROM days
        WHERE days.company_standardised = cycles.company_standardised AND form_type = '10-Q'
            AND days.filing_date > previous_date AND days.filing_date <= cycles.filing_date
    ) AS n_quarterly
FROM cycles
WHERE previous_date IS NOT NULL
