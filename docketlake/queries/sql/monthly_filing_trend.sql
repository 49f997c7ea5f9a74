WITH months AS (
    SELECT year, month, count(*) AS n_filings, count(*) FILTER (form_type = '10-K') AS n_annual
    FROM ${curated}
    GROUP BY ALL
)
SELECT
    *,
    n_filings / sum(n_filings) OVER (PARTITION BY year) AS year_share,
    coalesce(sum(n_filings) OVER (
        ORDER BY year * 12 + month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
    ), 0)::BIGINT AS prior_year_filings,
    (sum(n_filings) OVER (ORDER BY year * 12 + month RANGE 11 PRECEDING))::BIGINT
        AS trailing_12_filings
FROM months
