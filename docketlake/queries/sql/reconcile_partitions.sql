SELECT
    year(filed_on)::INT AS year,
    month(filed_on)::INT AS month,
    count(*) AS raw_rows,
    count(company) FILTER (length(filing_date) = 10) AS curated_rows,
    CASE
        WHEN raw_rows = curated_rows THEN 'match'
        WHEN curated_rows = 0 THEN 'missing_in_curated'
        ELSE 'count_differs'
    END AS status
FROM ${dated}
WHERE filed_on IS NOT NULL
GROUP BY 1, 2
