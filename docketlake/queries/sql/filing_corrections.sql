WITH fields AS (
    SELECT DISTINCT
        record_id, fetched_at, accession_number, bare_cik,
        unnest(['company', 'form_type', 'filing_date', 'primary_document']) AS field_name,
        unnest([company, form_type, filed_on::VARCHAR, primary_document]) AS new_value
    FROM ${valid}
)
SELECT
    record_id, field_name, accession_number,
    lag(record_id) OVER versions AS previous_record_id,
    lag(new_value) OVER versions AS old_value,
    new_value
FROM fields
WINDOW versions AS (
    PARTITION BY accession_number, bare_cik, field_name ORDER BY fetched_at, record_id
)
QUALIFY previous_record_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
