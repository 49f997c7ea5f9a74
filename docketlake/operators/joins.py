"""Join utilities for large tables with skewed keys."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from docketlake.sizing import (
    get_broadcast_threshold,
    can_broadcast,
    get_shuffle_partitions,
)
from docketlake.workspace import checkpoint_to_parquet

# Number of most frequent keys considered for salting, and number tracked by the top-k sketch.
_HOT_KEY_CANDIDATES = 256
_SKETCH_SIZE = 4096
# Merge the per-partition sketches in this many groups rather than in a single task.
_SKETCH_MERGE_PARTITIONS = 128
# Up to this many 8-byte key hashes are always safe to broadcast.
_MOST_BROADCAST_KEYS = 1_000_000
# Each key sets bits in one 64-bit Bloom filter word, at positions read from these hash offsets.
# With eight keys per word, the false positive rate is about 3%.
_BIT_SHIFTS = (40, 46, 52, 58)
_KEYS_PER_WORD = 8
_MIN_BLOOM_WORDS = 1024


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key, using a left, inner or left anti join.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, a sketch of
    the join keys identifies hot keys that would overload a task. Their fact rows are salted with
    a hash of the ``spread_by`` columns, and only their lookup rows are replicated. Unlike AQE skew
    join handling, this does not depend on the shape of the surrounding query plan.
    """
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(join_keys), how)
    return salted_join(
        facts, lookup, join_keys, spread_by, how, salts_per_key(facts, join_keys)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    n_salts: Column | None,
) -> DataFrame:
    """Join like ``lookup_join`` with precomputed ``salts_per_key``, for repeatedly joined facts."""
    join_keys = list(join_keys)
    if n_salts is None:
        return facts.join(lookup, join_keys, how)

    salted_facts = facts.withColumn("_salt", pmod(xxhash64(*spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def salts_per_key(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per key, or None if there are no hot keys.

    Each salt is sized to hold at most half the rows of an average shuffle partition.
    """
    key_hash = xxhash64(*keys)
    sketch = expr(f"approx_top_k(key_hash, {_HOT_KEY_CANDIDATES}, {_SKETCH_SIZE})")
    summaries = (
        facts.select(key_hash.alias("key_hash"))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(F.count("*").alias("n_rows"), sketch.alias("top"))
        .collect()
    )
    n_rows = sum(summary["n_rows"] for summary in summaries)
    key_counts = sum(
        (Counter(dict(summary["top"])) for summary in summaries), Counter()
    )

    rows_per_salt = max(1.0, n_rows / get_shuffle_partitions(facts.sparkSession) / 2)
    top_keys = key_counts.most_common(_HOT_KEY_CANDIDATES)
    hot_key_salts = {
        key: math.ceil(count / rows_per_salt)
        for key, count in top_keys
        if count > rows_per_salt
    }
    if not hot_key_salts:
        return None
    salt_map = map_from_arrays(
        lit(list(hot_key_salts)), lit(list(hot_key_salts.values()))
    )
    return coalesce(
        try_element_at(salt_map.cast("map<bigint, bigint>"), key_hash), lit(1)
    )


def prefilter_for_batch(
    table: DataFrame, key: Column, batch_keys: DataFrame
) -> DataFrame:
    """Prefilter a large static ``table`` to the rows that can join with a micro-batch.

    ``batch_keys`` has a single column of join keys. If there are few enough to broadcast, the
    table is not shuffled. Only hashes are compared, so false positives are possible.
    """
    hashes = batch_keys.select(
        xxhash64(*batch_keys.columns).alias("_wanted")
    ).distinct()
    if hashes.count() <= _MOST_BROADCAST_KEYS:
        hashes = broadcast(hashes)
    return table.join(hashes, xxhash64(key) == col("_wanted"), "left_semi")


def with_bloom_flag(
    df: DataFrame, key_hash: Column, hashes: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the 64-bit ``key_hash`` is not in ``hashes``.

    ``df`` is not shuffled. The single column of ``hashes`` is aggregated into a Bloom filter whose
    size is capped so it can always be broadcast; overfilling it only raises the false positive
    rate. If broadcast joins are disabled in the session, all rows are flagged.
    """
    if get_broadcast_threshold(df.sparkSession) < 0:
        return df.withColumn(flag_col, lit(True))

    n_words = min(
        max(hashes.count() // _KEYS_PER_WORD, _MIN_BLOOM_WORDS), _MOST_BROADCAST_KEYS
    )
    word_index = pmod("_hash", lit(n_words)).alias("_word")
    bit_positions = (f"int(shiftright(_hash, {shift}) & 63)" for shift in _BIT_SHIFTS)
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        hashes.toDF("_hash").groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        df.withColumn("_hash", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
        .select(
            *df.columns,
            bitmask.eqNullSafe(col("_bits").bitwiseAND(bitmask)).alias(flag_col),
        )
    )


def apply_bloom_filter(df: DataFrame, key_hash: Column, hashes: DataFrame) -> DataFrame:
    """Drop nearly all rows whose ``key_hash`` is not in ``hashes``, to reduce a later shuffle."""
    flagged = with_bloom_flag(df, key_hash, hashes, "_is_possible")
    return flagged.filter("_is_possible").drop("_is_possible")


def find_duplicate_key_hashes(df: DataFrame, key: str) -> DataFrame:
    """Return the ``xxhash64`` of each duplicated ``key`` value. Only hashes are shuffled."""
    counts = df.groupBy(xxhash64(key).alias("_key_hash")).count()
    return checkpoint_to_parquet(
        counts.filter("count > 1").drop("count"), "repeated_keys"
    )


def prefilter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null or unique ``key`` before expensive processing of duplicates.

    Some unique keys may remain as false positives, but duplicate keys are never dropped.
    """
    non_null_df = df.filter(col(key).isNotNull())
    return apply_bloom_filter(
        non_null_df, xxhash64(key), find_duplicate_key_hashes(non_null_df, key)
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build a join condition on ``join_keys`` that treats nulls as equal."""
    return [left[key].eqNullSafe(right[key]) for key in join_keys]
