SELECT
    company_ord, page_ord, company, source_name,
    CASE
        WHEN source_name IS NULL THEN 'unnamed'
        WHEN payload IS NULL THEN 'missing'
        ELSE 'unparsable'
    END AS error_kind
FROM ${sources}
WHERE body IS NULL
