"""Read and write many small files at a cost that scales with data size rather than file count."""

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    sequence,
    sha2,
    substring,
)

from docketlake.session import temporary_settings


def small_file_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Let scans started within the context pack up to thousands of files into each task.

    Spark's default file open cost is 4 MB, which limits a task to 32 files however small they are.
    """
    return temporary_settings(spark, {"spark.sql.files.openCostInBytes": "32k"})


def write_mounted_files(
    files_df: DataFrame, partition_keys: Sequence[str], root: str
) -> None:
    """Write each ``content_text`` as a file in its KEY=VALUE partition under the mounted ``root``.

    On a mounted file system, Spark's writer may spawn processes for every file and commits all
    files on the driver. Here each task commits its own files with an atomic rename. Within one
    call, file names are derived from the content, so task retries create no duplicates.
    """
    content_col = col("content_text")
    digest = substring(sha2(content_col, 256), 1, 32)
    file_name_col = format_string(
        f"part-{uuid.uuid4().hex[:12]}-%s-%d.txt", digest, "copy"
    )
    output_df = (
        files_df.groupBy(content_col, *partition_keys)
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select(
            file_name_col.alias("name"), content_col.cast("binary"), *partition_keys
        )
        .repartition("name")
    )

    def write_partition(rows: Iterable[Row]) -> None:
        def escape_partition_value(value: object) -> str:
            if value in (None, ""):
                return "__HIVE_DEFAULT_PARTITION__"
            return re.sub(
                r"[\0-\x1f%/:=\\]", lambda match: f"%{ord(match[0]):02X}", str(value)
            )

        @cache
        def ensure_partition_dir(*partition_values: object) -> Path:
            partition_dir = Path(
                root,
                *map(
                    "{}={}".format,
                    partition_keys,
                    map(escape_partition_value, partition_values),
                ),
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            return partition_dir

        temp_name = f".{uuid.uuid4().hex}"
        for file_name, content, *partition_values in rows:
            temp_path = ensure_partition_dir(*partition_values) / temp_name
            temp_path.write_bytes(content)
            temp_path.replace(temp_path.with_name(file_name))

    Path(root).mkdir(parents=True, exist_ok=True)
    output_df.foreachPartition(write_partition)
