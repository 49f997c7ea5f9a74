SELECT
    (row_number() OVER (ORDER BY company_ord, page_ord, pos))::INT AS row_no,
    company, filing_date, form_type
FROM ${ingested}
WHERE outcome = 'saved'
QUALIFY row_no <= 5
