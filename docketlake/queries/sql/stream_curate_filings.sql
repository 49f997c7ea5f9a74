SELECT DISTINCT * FROM ${curated}
