-- The raw files' records, with the date and the bare cik of those that curation keeps.
SELECT
    *,
    version_id AS record_id,
    CASE
        WHEN company IS NOT NULL
            AND regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND filing_date NOT LIKE '0000%'
        THEN try_strptime(filing_date, '%Y-%m-%d')::DATE
    END AS filed_on,
    CASE WHEN cik <> '' THEN coalesce(nullif(ltrim(cik, '0'), ''), '0') END AS bare_cik
FROM ${raw_records}
