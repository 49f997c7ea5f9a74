SELECT * EXCLUDE (record_id) FROM ${curated}
