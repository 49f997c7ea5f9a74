-- The valid records, numbered within their accession number from the first and from the last.
SELECT
    *,
    CASE WHEN regexp_full_match(cik, '[0-9]{1,10}') THEN cik::BIGINT END AS filer_id,
    row_number() OVER (PARTITION BY accession_number ORDER BY fetched_at, record_id) AS from_first,
    row_number() OVER (
        PARTITION BY accession_number ORDER BY fetched_at DESC, record_id DESC
    ) AS from_last
FROM ${checked}
WHERE reason = 'valid'
