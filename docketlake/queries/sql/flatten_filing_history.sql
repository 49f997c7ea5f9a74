SELECT * FROM ${source_records}
