WITH companies AS (
    SELECT list(DISTINCT year) AS years
    FROM ${curated}
    WHERE form_type = '10-K'
    GROUP BY company_standardised
)
SELECT
    year,
    count(*) AS n_active,
    count(*) FILTER (year = list_min(years)) AS n_new,
    count(*) FILTER (list_contains(years, year - 1)) AS n_continuing,
    n_active - n_new - n_continuing AS n_returning,
    count(*) FILTER (year = list_max(years)) AS n_last
FROM (SELECT years, unnest(years) AS year FROM companies)
GROUP BY year
