SELECT
    company_ord,
    filers.company,
    count(outcome) AS fetched,
    count(*) FILTER (outcome = 'invalid') AS n_invalid,
    count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
    count(*) FILTER (outcome = 'saved') AS accepted
FROM filers LEFT JOIN ${ingested} USING (company_ord)
GROUP BY ALL
