SELECT
    nullif(company, '') AS company,
    nullif(cik, '') AS cik,
    nullif(form_type, '') AS form_type,
    filed_on::VARCHAR AS filing_date,
    nullif(accession_number, '') AS accession_number,
    nullif(primary_document, '') AS primary_document,
    nullif(filing_year, '') AS filing_year,
    printf('%04d', year(filed_on)) AS ingest_year,
    printf('%02d', month(filed_on)) AS ingest_month
FROM ${dated}
WHERE filed_on IS NOT NULL
