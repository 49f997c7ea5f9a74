-- One row per element of each page's form array.
WITH arrays AS (
    SELECT
        company_ord, page_ord, company, cik,
        json_extract_string(page, '$.form[*]') AS forms,
        json_extract_string(page, '$.filingDate[*]') AS dates,
        json_extract_string(page, '$.accessionNumber[*]') AS numbers,
        json_extract_string(page, '$.primaryDocument[*]') AS names
    FROM ${sources}
),
zipped AS (
    SELECT
        company_ord, page_ord, unnest(range(len(forms)))::INT AS pos, company, cik,
        unnest(forms) AS form, unnest(dates) AS day,
        unnest(numbers) AS number, unnest(names) AS name
    FROM arrays
)
SELECT
    company_ord, page_ord, pos, company, cik,
    coalesce(form, '') AS form_type,
    coalesce(day, '') AS filing_date,
    coalesce(number, '') AS accession_number,
    coalesce(name, '') AS primary_document
FROM zipped
WHERE pos IS NOT NULL
