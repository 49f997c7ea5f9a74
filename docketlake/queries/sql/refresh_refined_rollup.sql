WITH old_state AS (
    WITH chosen AS (
        SELECT * FROM ${valid}
        WHERE batch_id < (SELECT max(batch_id) FROM filings)
        QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY from_last) = 1
    )
    SELECT *, false AS is_new FROM ${curation_of_chosen}
),
new_state AS (
    WITH chosen AS (SELECT * FROM ${valid} WHERE from_last = 1)
    SELECT *, true AS is_new FROM ${curation_of_chosen}
),
compared AS (
    SELECT
        company_standardised, filing_year,
        nullif(count(*) FILTER (NOT is_new), 0) AS old_total,
        min(filing_date) FILTER (NOT is_new) AS old_first,
        max(filing_date) FILTER (NOT is_new) AS old_last,
        nullif(count(*) FILTER (is_new), 0) AS total_filings,
        min(filing_date) FILTER (is_new) AS first_filing,
        max(filing_date) FILTER (is_new) AS most_recent_filing
    FROM (FROM old_state UNION ALL FROM new_state)
    GROUP BY ALL
)
SELECT
    company_standardised, filing_year,
    CASE
        WHEN old_total IS NULL THEN 'inserted'
        WHEN total_filings IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_kind,
    total_filings, first_filing, most_recent_filing
FROM compared
WHERE old_total IS DISTINCT FROM total_filings
    OR old_first <> first_filing
    OR old_last <> most_recent_filing
