SELECT * FROM ${crawled_columns}
