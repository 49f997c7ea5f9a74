SELECT
    accession_number, record_id, company, form_type, filed_on AS filing_date, primary_document,
    count(DISTINCT record_id) OVER (PARTITION BY accession_number) AS n_records
FROM ${valid}
QUALIFY from_last = 1
