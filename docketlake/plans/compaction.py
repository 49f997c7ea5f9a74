"""Compact the small files that incremental loads leave in monthly partitions."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod

from docketlake.plans.months import in_months
from docketlake.schemas import INT, LONG, build_schema
from docketlake.sizing import get_shuffle_partitions
from docketlake.sources.catalog import Table
from docketlake.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2


class _MonthPlan(NamedTuple):
    year: int
    month: int
    first_file: int
    n_files: int


def get_partition_file_stats(spark: SparkSession, table: Table) -> DataFrame:
    """Return the data file count and total bytes for each (year, month) partition of a table."""
    return (
        table.files(spark)
        .groupBy("year", "month")
        .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
    )


def compact(
    spark: SparkSession, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition to the target file size; return ``files_before`` and ``files_after``.

    Partitions that are already compact are skipped, and a partition's old files are kept until all
    new ones are written. Must not run concurrently with another job that writes to the table.
    """
    stats_before = get_partition_file_stats(spark, table).collect()
    plans, n_new_files = [], 0
    for year, month, n_files, n_bytes in stats_before:
        n_target_files = max(1, math.ceil(n_bytes / target_file_bytes))
        if n_target_files < n_files:
            plans.append(_MonthPlan(year, month, n_new_files, n_target_files))
            n_new_files += n_target_files
    if plans:
        _rewrite_partitions(spark, table, plans, n_new_files)
    logger.info(
        "Compacted %d months of %s into %d files",
        len(plans),
        table.location,
        n_new_files,
    )

    counts_before = (row[:3] for row in stats_before)
    counts_after = get_partition_file_stats(spark, table).select(
        "year", "month", col("n_files").alias("files_after")
    )
    return create_local_dataframe(
        spark, counts_before, build_schema(year=INT, month=INT, files_before=LONG)
    ).join(counts_after, ["year", "month"])


def _rewrite_partitions(
    spark: SparkSession, table: Table, plans: list[_MonthPlan], n_new_files: int
) -> None:
    """Rewrite partitions, distributing rows by a hash of file name and row index to avoid skew."""
    n_tasks = max(
        min(n_new_files, get_shuffle_partitions(spark)),
        *(plan.n_files for plan in plans)
    )
    plans_df = create_local_dataframe(
        spark, plans, build_schema(**dict.fromkeys(_MonthPlan._fields, INT))
    )
    output_file_id = col("first_file") + pmod("place", "n_files")
    repartitioned = (
        table.read_stored(spark)
        .filter(in_months((plan.year, plan.month) for plan in plans))
        .withColumn("place", F.hash("_metadata.file_name", "_metadata.row_index"))
        .join(broadcast(plans_df), ["year", "month"])
        .repartitionById(n_tasks, output_file_id % n_tasks)
    )
    table.overwrite_partitions(repartitioned, distributed=True)
