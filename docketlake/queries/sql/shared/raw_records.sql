-- The well-formed records of the live raw data files, by header name.
SELECT
    version_id, record_no,
    nullif(cells[list_position(header, 'company')], '') AS company,
    nullif(cells[list_position(header, 'cik')], '') AS cik,
    nullif(cells[list_position(header, 'form_type')], '') AS form_type,
    nullif(cells[list_position(header, 'filing_date')], '') AS filing_date,
    nullif(cells[list_position(header, 'accession_number')], '') AS accession_number,
    nullif(cells[list_position(header, 'primary_document')], '') AS primary_document,
    nullif(cells[list_position(header, 'filing_year')], '') AS filing_year,
    regexp_extract(object_path, 'ingest_year=([0-9]+)', 1) AS ingest_year,
    regexp_extract(object_path, 'ingest_month=([0-9]+)', 1) AS ingest_month
FROM ${raw_csv_records}
WHERE is_data_file AND record_no > 0 AND len(cells) = len(header)
