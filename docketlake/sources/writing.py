"""Write helpers that collect row counts as observed metrics, avoiding a second pass.

A count is exact when observed in an action's final stage. Upstream of a shuffle, it also includes
rows recomputed after executor loss, and it is unavailable if no rows pass through.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import call_function, concat_ws, count, lit

# Row counts keyed by partition values, formatted as in the partition directory names.
PartitionCounts = Counter[tuple[str, ...]]

# Tables are partitioned by month, and this covers every month of every four-digit year.
_MAX_PARTITIONS = 120_000


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gets its row count after an action runs."""
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("n_rows"))
    return observed_df, lambda: observation.get["n_rows"]


def observe_partition_counts(
    rows: DataFrame, partition_keys: Sequence[str]
) -> tuple[DataFrame, Callable[[], PartitionCounts]]:
    """Like ``observe_row_count``, but count rows per partition.

    Observations do not support grouping, so this uses a frequent-items sketch, which is exact
    when its capacity covers every distinct item.
    """
    observation = Observation()
    capacity = lit(_MAX_PARTITIONS)
    sketch = call_function(
        "approx_top_k", concat_ws("/", *partition_keys), capacity, capacity
    )

    def get_partition_counts() -> PartitionCounts:
        partitions = observation.get["partitions"]
        return Counter(
            {tuple(values.split("/")): n_rows for values, n_rows in partitions}
        )

    return rows.observe(observation, sketch.alias("partitions")), get_partition_counts


def write_files(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    **options: str,
) -> int:
    """Write ``rows`` without repartitioning and return the number of rows written."""
    observed_df, get_row_count = observe_row_count(rows)
    observed_df.write.save(location, file_format, mode, **options)
    return get_row_count()


def overwrite_and_reload(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet data at ``location`` with ``rows`` and read it back."""
    rows.write.parquet(location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
