"""Corpus table reader and helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from docketlake.operators.joins import lookup_join
from docketlake.operators.ordering import first_per_key
from docketlake.sizing import estimated_bytes
from docketlake.sources.tables import get_table_location
from docketlake.workspace import checkpoint_to_parquet

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``.

    Tables with few splits are repartitioned, since text processing costs far more than a shuffle.
    """
    df = spark.read.parquet(get_table_location(data_dir, table_name))
    parallelism = spark.sparkContext.defaultParallelism
    is_underpartitioned = 1 < estimated_bytes(df) / _MIN_SPLIT_BYTES < parallelism
    return df.repartition(parallelism) if is_underpartitioned else df


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 25% holdout set, which no model may train on."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Return a unique ``row_id``, ``doc_id``, full ``text`` and the input ``row`` per document.

    ``row_id`` equals ``doc_id`` unless that is null or duplicated, in which case it is a hash of
    id and text. Different texts stay separate, and rows with the same id and text are deduplicated.
    """
    rows = docs.select(
        col("doc_id").cast("bigint").alias("row_id"),
        col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
        struct("*").alias("row"),
    )
    ambiguous_ids = rows.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if ambiguous_ids.isEmpty():
        return rows

    ambiguous_ids = checkpoint_to_parquet(
        ambiguous_ids.select("doc_id", lit(True).alias("repeated")), "unclear_ids"
    )
    flagged = lookup_join(rows, ambiguous_ids, ["doc_id"], spread_by=["text"])
    is_ambiguous = col("repeated").isNotNull() | col("doc_id").isNull()
    rekeyed = flagged.filter(is_ambiguous).withColumn(
        "row_id", xxhash64("doc_id", "text")
    )
    deduplicated = first_per_key(rekeyed, ["row_id"], [col("row").cast("string")])
    return flagged.filter(~is_ambiguous).unionByName(deduplicated).drop("repeated")


def exclude_rows(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``with_row_ids`` output to ``excluded`` on ``row_id`` and return the input rows."""
    excluded_ids = checkpoint_to_parquet(excluded.select("row_id"), "dropped_ids")
    return lookup_join(rows, excluded_ids, ["row_id"], ["row_id"], "left_anti").select(
        "row.*"
    )
