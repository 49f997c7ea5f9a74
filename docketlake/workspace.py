"""Checkpointing and caching helpers. Checkpoints use shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="docketlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique location under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/docketlake/{prefix}_{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that multiple consumers can reuse it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``df`` by writing it to Parquet and reading it back.

    This gives the optimizer accurate size statistics and enables column pruning, which helps with
    wide intermediates and in loops, where size estimates would compound across iterations.
    """
    spark = df.sparkSession
    location = make_unique_location(spark, prefix)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block and unpersist it on exit, for data that must not be retained.

    Lineage is preserved, so partitions are recomputed after executor loss.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()
