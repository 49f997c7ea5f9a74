WITH batch AS (
    SELECT accession_number, company, filed_on, filing_year
    FROM ${valid}
    WHERE batch_id = (SELECT max(batch_id) FROM filings)
    QUALIFY row_number() OVER (
        PARTITION BY accession_number ORDER BY fetched_at DESC, record_id DESC
    ) = 1
),
merged AS (
    FROM batch
    UNION ALL
    SELECT accession_number, company, strptime(filing_date, '%Y-%m-%d')::DATE, filing_date[:4]
    FROM ${saved_filings} ANTI JOIN batch USING (accession_number)
),
company_years AS (
    SELECT
        coalesce(ticker, company) AS company_standardised,
        CASE WHEN regexp_full_match(filing_year, '[0-9]{4}') THEN filing_year::INT END AS filing_year,
        count(*) AS total_filings,
        min(filed_on) AS first_filing,
        max(filed_on) AS most_recent_filing
    FROM merged LEFT JOIN tickers USING (company)
    GROUP BY 1, 2
)
SELECT
    *,
    (sum(total_filings) OVER (PARTITION BY filing_year))::BIGINT AS year_filings,
    count(*) OVER (PARTITION BY filing_year) AS year_filers,
    total_filings AS analyst_filings
FROM company_years
