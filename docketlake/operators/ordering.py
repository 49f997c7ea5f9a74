"""Skew-resistant, order-dependent operators that never send all of a key's rows to one task.

A window partitioned by a key sorts that key's rows in a single task, which fails when one filer,
accession number or principal accounts for a large share of a table. These operators reduce the
rows before the shuffle or split a key across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from docketlake.workspace import checkpoint

SortOrder = Sequence[str | Column]

# Number of salt buckets per key in flag_first.
_SALTS_PER_KEY = 65536


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, *extra_aggs: Column
) -> DataFrame:
    """Return the first row of each key in ascending ``order``, plus per-key ``extra_aggs``.

    Implemented as an aggregation, so each task shuffles one row per key and streaming is supported.
    """
    return _select_row_per_key(
        rows, keys, min_by(_non_key_struct(rows, keys), struct(*order)), extra_aggs
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, *extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row of each key."""
    return _select_row_per_key(
        rows, keys, max_by(_non_key_struct(rows, keys), struct(*order)), extra_aggs
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    # Spark uses a sort-based aggregation here, which is fast only if the keys' first eight bytes
    # differ. Accession numbers and paths tend to share a prefix, so group by a hash first.
    aggregated = rows.groupBy(F.hash(*keys), *keys).agg(
        row_agg.alias("_row"), *extra_aggs
    )
    extra_names = aggregated.columns[aggregated.columns.index("_row") + 1 :]
    return aggregated.select(*keys, "_row.*", *extra_names).select(
        *rows.columns, *extra_names
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in ``rank_column``.

    Spark applies a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the
    shuffle, so each task shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def flag_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], flag_column: str
) -> DataFrame:
    """Keep all rows and flag the first of each key; ``order`` must be unique within a key.

    Rows are ranked within salt buckets, then only each bucket's first row is ranked per key.
    """

    def is_first_in_bucket() -> Column:
        return (
            F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) == 1
        )

    return (
        rows.withColumn("_part", pmod(xxhash64(*order), lit(_SALTS_PER_KEY)))
        .withColumn("_part", when(~is_first_in_bucket(), col("_part")))
        .withColumn(flag_column, is_first_in_bucket() & col("_part").isNull())
        .drop("_part")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the last non-null ``value`` in the preceding rows of the same key.

    With a value on every row this is ``lag``; with values on some rows it is an as-of join.
    Rows with a non-null value must be unique in ``order`` within their key.

    The table is range-partitioned by (keys, order), which gives evenly sized partitions regardless
    of key skew, and a window runs within each partition. Only a partition's first key can start
    in an earlier partition, so one carryover row per partition fills in the missing values.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumns({"_key": struct(*keys), "_value": value})
    preceding_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumn(
            output_column, last("_value", ignorenulls=True).over(preceding_window)
        )
        .join(
            broadcast(_compute_range_carryover(partitioned, order)),
            ["_range", "_key"],
            "left",
        )
        .select(*rows.columns, coalesce(output_column, "_carried").alias(output_column))
    )


def _compute_range_carryover(partitioned: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each range partition's first key and its last non-null value in earlier partitions."""
    sort_key = when(col("_value").isNotNull(), struct("_key", *order))
    boundaries = partitioned.groupBy("_range").agg(
        F.min("_key").alias("first_key"),
        max_by(struct("_key", "_value"), sort_key).alias("last"),
    )
    range_start = struct(
        lit(True).alias("opens"),
        col("first_key").alias("_key"),
        lit(None).alias("_value"),
    )
    range_end = struct(lit(False).alias("opens"), "last._key", "last._value")
    carryover_window = Window.partitionBy("_key").orderBy("_range", desc("opens"))
    return (
        boundaries.select("_range", inline(array(range_start, range_end)))
        .withColumn("_carried", last("_value", ignorenulls=True).over(carryover_window))
        .filter("opens")
        .select("_range", "_key", "_carried")
    )
