"""A governed data lake for regulatory filings, built on PySpark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` handles storage I/O, ``plans`` and ``streaming`` contain the jobs
that modify a lake, and ``queries`` runs each of them against a directory of Parquet tables.
"""

__version__ = "0.1.0"
