SELECT * FROM ${raw_records}
