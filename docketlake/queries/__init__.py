"""Reports and jobs as functions that take a SparkSession and a directory of Parquet input tables.

Jobs that write data create their own lake in the shared directory and read their results back from
it. The ``sql`` package contains DuckDB reference implementations of most queries.
"""
