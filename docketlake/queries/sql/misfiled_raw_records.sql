WITH dated AS (
    SELECT * REPLACE (try_strptime(filing_date, '%Y-%m-%d')::DATE AS filing_date)
    FROM ${raw_records}
    WHERE regexp_full_match(filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND filing_date NOT LIKE '0000%'
)
SELECT version_id, record_no, accession_number, filing_date, ingest_year, ingest_month
FROM dated
WHERE year(filing_date) <> ingest_year::INT OR month(filing_date) <> ingest_month::INT
