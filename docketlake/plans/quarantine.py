"""Permanent quarantine storage for rejected rows and their rejection reasons."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from docketlake.lake import Lake
from docketlake.sources.writing import write_files
from docketlake.workspace import cached

logger = logging.getLogger(__name__)


def set_aside(df: DataFrame, lake: Lake, table_name: str) -> int:
    """Add ``df`` to the quarantine table ``table_name`` and return the row count.

    Each load writes to a directory named after the checksum of its rows, so it never overwrites
    rows quarantined by other loads, and reruns are idempotent.
    """
    checksum_expr = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
    with cached(df):
        n_rows, checksum = df.agg(count("*"), checksum_expr).first()
        if n_rows:
            location = lake.path(
                "quarantine", table_name, f"load=x{int(checksum) % 2**64:016x}"
            )
            write_files(df.hint("rebalance"), location)
            logger.info("Set aside %d rows in %s", n_rows, location)
    return n_rows
