"""Builders for small input tables. All names, IDs and text are synthetic test data."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from docketlake.schemas import INPUT_TABLE_SCHEMAS

BASE_TIME = datetime(2025, 1, 1)


def timestamp_at(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name])
    )


def make_dataframe(spark: SparkSession, table_name: str, rows=()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables) -> str:
    """Write each input table as a single Parquet file, empty unless rows are given."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_input_file(
    folder: Path, table_name: str, rows, age: timedelta = timedelta()
) -> None:
    """Add a Parquet file to an input table's directory, backdating its mtime by ``age``."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (time.time(), time.time() - age.total_seconds()))


def get_data_file_mtimes(location: str) -> dict[str, int]:
    """Return the modification time of each data file under a location, keyed by relative path."""
    return {
        str(path.relative_to(location)): path.stat().st_mtime_ns
        for path in Path(location).rglob("part-*")
    }


def make_filing(record_id: int, **overrides) -> dict:
    return {
        "record_id": record_id,
        "batch_id": 1,
        "fetched_at": timestamp_at(minutes=record_id),
        "company": "Alder Bank",
        "cik": "0000000042",
        "form_type": "10-K",
        "filing_date": "2024-02-15",
        "accession_number": f"0000000042-24-{record_id:06d}",
        "primary_document": "report.htm",
        "filing_year": "2024",
        **overrides,
    }


def filer(company_ord: int, **overrides) -> dict:
    return {
        "company_ord": company_ord,
        "company": f"Filer {company_ord}",
        "cik": f"{company_ord:010d}",
        **overrides,
    }


def make_filing_arrays(
    *accession_numbers: str, form: str = "10-K", day: str = "2024-02-15"
) -> dict:
    """Build the parallel arrays for a page of filings."""
    n = len(accession_numbers)
    return {
        "form": [form] * n,
        "filingDate": [day] * n,
        "accessionNumber": list(accession_numbers),
        "primaryDocument": ["report.htm"] * n,
    }


def make_document(company_ord: int, recent: dict, *page_names: str) -> dict:
    payload = {
        "filings": {"recent": recent, "files": [{"name": name} for name in page_names]}
    }
    return make_response(company_ord, json.dumps(payload))


def make_response(company_ord: int, payload: str | None) -> dict:
    return {
        "doc_name": f"CIK{company_ord:010d}.json",
        "fetched_at": BASE_TIME,
        "payload": payload,
    }


def make_history_page(page_name: str, filing_arrays: dict) -> dict:
    return {
        "page_name": page_name,
        "fetched_at": BASE_TIME,
        "payload": json.dumps(filing_arrays),
    }


def make_object_version(
    version_id: int, content: str | None = None, **overrides
) -> dict:
    return {
        "version_id": version_id,
        "lake_zone": "raw",
        "object_path": f"filings/ingest_year=2024/ingest_month=02/{version_id}.csv",
        "modified_at": BASE_TIME,
        "size_bytes": 10,
        "is_delete_marker": False,
        "content_text": content,
        **overrides,
    }


def make_scan_record(version_id: int, scanned_at: datetime = BASE_TIME) -> dict:
    return {"version_id": version_id, "scanned_at": scanned_at, "scanner": "job"}


def make_finding(finding_id: int, **overrides) -> dict:
    return {
        "finding_id": finding_id,
        "created_at": BASE_TIME,
        "lake_zone": "raw",
        "finding_type": "SensitiveData:S3Object/Personal",
        "severity": "High",
        **overrides,
    }


def make_grant_event(
    event_id: int, column_names: list | None = None, **overrides
) -> dict:
    return {
        "event_id": event_id,
        "event_at": timestamp_at(hours=event_id),
        "event_kind": "grant",
        "principal_name": "analyst",
        "table_name": "curated_filings",
        "permission": "SELECT",
        "column_names": column_names,
        **overrides,
    }


def make_read_request(
    request_id: int, column_names: list | None = None, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(hours=request_id),
        "principal_name": "analyst",
        "table_name": "curated_filings",
        "column_names": column_names,
        **overrides,
    }
