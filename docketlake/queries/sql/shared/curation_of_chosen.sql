-- The dated records in the relation "chosen", in curated form.
SELECT
    record_id,
    company,
    coalesce(ticker, company) AS company_standardised,
    form_type,
    filed_on AS filing_date,
    CASE WHEN regexp_full_match(filing_year, '[0-9]{4}') THEN filing_year::INT END AS filing_year,
    primary_document,
    accession_number,
    sha256(bare_cik) AS cik_masked,
    year(filed_on)::INT AS year,
    month(filed_on)::INT AS month
FROM chosen LEFT JOIN tickers USING (company)
