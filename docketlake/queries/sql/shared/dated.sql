-- Every fetched record with its date, padded or not, and its cik without leading zeros.
SELECT
    *,
    CASE
        WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND filing_date NOT LIKE '0000%'
        THEN try_strptime(filing_date, '%Y-%m-%d')::DATE
    END AS filed_on,
    CASE WHEN cik <> '' THEN coalesce(nullif(ltrim(cik, '0'), ''), '0') END AS bare_cik
FROM filings
