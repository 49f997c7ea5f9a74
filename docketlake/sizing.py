"""DataFrame size estimates for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame, SparkSession

# Bytes of compressed text that one core processes in about a second and a minute, respectively.
_MIN_TASK_BYTES = 1024**2
_TARGET_TASK_BYTES = 32 * 1024**2


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, based on input file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count from input size, for shuffles that AQE cannot resize."""
    spark = dfs[0].sparkSession
    target_partitions = sum(map(estimated_bytes, dfs)) // _TARGET_TASK_BYTES
    return min(
        get_shuffle_partitions(spark),
        max(target_partitions, spark.sparkContext.defaultParallelism),
    )


def repartition_small_text_table(df: DataFrame) -> DataFrame:
    """Repartition a table of long texts if it is too small to give every core a file split.

    Parsing or scanning text costs far more than shuffling it. Large tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        _MIN_TASK_BYTES < estimated_bytes(df) < n_cores * _TARGET_TASK_BYTES
    )
    return df.repartition(n_cores) if needs_repartition else df
