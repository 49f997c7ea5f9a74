SELECT * FROM ${saved_filings}
