WITH records AS (SELECT * FROM ${ingested} LEFT JOIN tickers USING (company)),
saved AS (SELECT * FROM records WHERE outcome = 'saved')
SELECT 'fetched' AS stage, count(*) AS n_rows FROM records
UNION ALL SELECT 'invalid', count(*) FROM records WHERE outcome = 'invalid'
UNION ALL SELECT 'duplicate', count(*) FROM records WHERE outcome = 'duplicate'
UNION ALL SELECT unnest(['saved', 'raw', 'curated']), count(*) FROM saved
UNION ALL SELECT 'refined_by_company_year', count(DISTINCT (coalesce(ticker, company), filing_year))
    FROM saved
UNION ALL SELECT 'refined_by_year', count(DISTINCT filing_year) FROM saved
