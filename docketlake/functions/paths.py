"""Expressions for parsing object paths in the filings tables' directory layout."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, when

from docketlake.functions.text import null_if_empty
from docketlake.schemas import CURATED_PARTITION_KEYS, RAW_PARTITION_KEYS

FILINGS_FOLDER = "filings"
COMPRESSED_EXTENSIONS = ("gz", "bz2", "zst")

_RAW_DATA_FILE_PATTERN = rf"\A{FILINGS_FOLDER}/ingest_year=([0-9]{{4}})/ingest_month=([0-9]{{2}})/[^/]+\.csv\z"
_PARTITION_KEYS = {"raw": RAW_PARTITION_KEYS, "curated": CURATED_PARTITION_KEYS}


def is_raw_data_file(path: Column) -> Column:
    """Check whether the path is a CSV file directly under a well-formed raw partition path."""
    return path.rlike(_RAW_DATA_FILE_PATTERN)


def is_csv_file(path: Column) -> Column:
    """Check whether the path ends in .csv, optionally followed by a compression extension."""
    return path.rlike(rf"\.csv(\.({'|'.join(COMPRESSED_EXTENSIONS)}))?\z")


def extract_raw_partition_keys(path: Column) -> dict[str, Column]:
    """Extract ``ingest_year`` and ``ingest_month`` as strings from a raw data file's path."""
    return {
        key: regexp_extract(path, _RAW_DATA_FILE_PATTERN, group)
        for group, key in enumerate(RAW_PARTITION_KEYS, start=1)
    }


def parse_partition(zone: Column, path: Column) -> dict[str, Column]:
    """Parse integer ``year`` and ``month`` from any file path in a raw or curated partition."""

    def extract_value(group: int) -> Column:
        per_zone = (
            when(
                zone == name,
                regexp_extract(path, _partition_file_pattern(*keys), group),
            )
            for name, keys in _PARTITION_KEYS.items()
        )
        return null_if_empty(coalesce(*per_zone)).cast("int")

    return {"year": extract_value(1), "month": extract_value(2)}


def _partition_file_pattern(year_key: str, month_key: str) -> str:
    return rf"\A{FILINGS_FOLDER}/{year_key}=([0-9]{{4}})/{month_key}=(0?[1-9]|1[0-2])/[^/]+\z"


def top_level_folder(path: Column) -> Column:
    """Return the path's top-level directory, or an empty string for a file at the root."""
    return regexp_extract(path, r"\A([^/]*)/", 1)


def file_extension(path: Column) -> Column:
    """Return the last file extension without its dot, or an empty string if there is none."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)
