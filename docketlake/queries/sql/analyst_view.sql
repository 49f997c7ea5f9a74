SELECT * EXCLUDE (record_id, accession_number, cik_masked) FROM ${curated}
