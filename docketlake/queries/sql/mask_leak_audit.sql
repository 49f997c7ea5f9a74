WITH leaks AS (
    SELECT
        year(filed_on)::INT AS year,
        regexp_matches(accession_number, '^[0-9]{10}')
            AND ltrim(left(accession_number, 10), '0') = ltrim(cik, '0') AS by_accession,
        ltrim(cik, '0') IN (SELECT ltrim(cik, '0') FROM filers WHERE cik <> '') AS by_registry
    FROM ${dated}
    WHERE company IS NOT NULL AND filed_on IS NOT NULL AND length(filing_date) = 10 AND cik <> ''
)
SELECT
    year,
    count(*) AS n_masked,
    count(*) FILTER (by_accession) AS n_by_accession,
    count(*) FILTER (by_registry) AS n_by_registry,
    count(*) FILTER (by_accession OR by_registry) AS n_recoverable
FROM leaks
GROUP BY ALL
