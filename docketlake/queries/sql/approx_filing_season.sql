SELECT
    year, form_type,
    count(*) AS n_filings,
    quantile_disc(filing_date, 0.1) AS p10_date,
    quantile_disc(filing_date, 0.5) AS p50_date,
    quantile_disc(filing_date, 0.9) AS p90_date
FROM ${curated}
GROUP BY ALL
