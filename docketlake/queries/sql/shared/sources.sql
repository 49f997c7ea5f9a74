-- Each registered filer's document (page 0) and listed pages, with their JSON if it is an object.
WITH documents AS (
    SELECT
        filers.*,
        'CIK' || cik || '.json' AS source_name,
        payload,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM filers LEFT JOIN submissions ON doc_name = 'CIK' || cik || '.json'
),
entries AS (
    SELECT *, unnest(range(json_array_length(body, '$.filings.files')::BIGINT)) AS entry
    FROM documents
),
listed AS (
    SELECT
        company_ord, company, cik,
        (entry + 1)::INT AS page_ord,
        json_extract_string(body, '$.filings.files[' || entry || '].name') AS source_name
    FROM entries
)
SELECT *, 0 AS page_ord, json_extract(body, '$.filings.recent')::VARCHAR AS page FROM documents
UNION ALL BY NAME
SELECT
    listed.*,
    payload,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body,
    body AS page
FROM listed LEFT JOIN history_pages ON page_name = source_name
