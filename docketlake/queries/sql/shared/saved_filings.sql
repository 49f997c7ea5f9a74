-- The filings that an ingest saves.
SELECT company, cik, form_type, filing_date, accession_number, primary_document, filing_year
FROM ${ingested}
WHERE outcome = 'saved'
