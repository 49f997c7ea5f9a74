"""Read and write CSV with headers and standard quoting so that text round-trips unchanged.

The one exception is that CSV cannot distinguish empty strings from nulls; both are read as null.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketlake.sources import storage
from docketlake.sources.writing import write_files

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so cap their size to bound each read task.
    "maxRecordsPerFile": "200000",
}
_HEADER_BYTES = 64 * 1024


def write_csv(df: DataFrame, location: str, mode: str = "overwrite") -> int:
    """Write ``df`` as CSV to the directory at ``location`` and return the row count."""
    # Unquoted, a row with a single empty field would be a blank line, which readers skip.
    quote_all = str(len(df.columns) == 1)
    return write_files(df, location, "csv", mode, quoteAll=quote_all, **CSV_OPTIONS)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, failing if a header does not match ``schema``.

    Auto-detecting line endings also normalises those inside quoted fields, so ``lineSep`` is set
    from the first file. Files with different line endings fail header validation.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, enforceSchema="false")
    df = reader.csv(location, lineSep="\n")
    for path in df.inputFiles()[:1]:
        header = storage.read_bytes(spark, unquote(path), _HEADER_BYTES).partition(
            b"\n"
        )[0]
        if header.endswith(b"\r"):
            return reader.csv(location, lineSep="\r\n")
    return df
