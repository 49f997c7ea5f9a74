WITH agents AS (
    SELECT
        year(filed_on)::INT AS year,
        left(accession_number, 10) AS sender,
        count(DISTINCT accession_number) AS n_filings,
        count(DISTINCT filer_id) AS n_clients
    FROM ${valid}
    WHERE regexp_full_match(accession_number, '[0-9]{10}-[0-9]{2}-[0-9]{6}')
        AND try_cast(left(accession_number, 10) AS BIGINT) <> filer_id
    GROUP BY ALL
)
SELECT *, n_filings / sum(n_filings) OVER (PARTITION BY year) AS year_share FROM agents
