"""Fuzzy-match company names to the closest mapped name within two edits, without a cross join.

Each name is split into five segments. Two edits affect at most two of them, so for some pair of
omitted segments, the other three appear unchanged in the misspelt name. Each pair yields a
blocking key (bucket), and only names in the same bucket are compared.

Names such as 'Fund Series 0001' produce a few oversized buckets. Names in a bucket differ only in
the omitted segments, so blocking is repeated on that remainder until the buckets are small or
only the edited characters remain. At that point all candidates in a bucket match equally well,
and the first one wins the tie. Blocking never drops a match.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from docketlake.functions.text import comparable_name
from docketlake.operators.joins import apply_bloom_filter
from docketlake.operators.ordering import top_per_key
from docketlake.sizing import can_broadcast, get_shuffle_partitions
from docketlake.workspace import checkpoint_to_parquet

MAX_DISTANCE = 2

# With five segments, a remainder of one or two characters has an empty segment before, between and
# after them, so an insertion can be omitted without also omitting an original character.
_NUM_SEGMENTS = 5
_NO_LENGTH_CHANGES = [(0, 0)]
_LENGTH_CHANGES = [
    pair
    for pair in product(range(-MAX_DISTANCE, MAX_DISTANCE + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_DISTANCE
]


def suggest_ticker_matches(
    filings: DataFrame, tickers: DataFrame, bucket_size: int = 32
) -> DataFrame:
    """Return company names missing from the ticker mapping, each with its closest mapped name.

    ``bucket_size`` trades comparisons against iterations and does not affect the result.
    """
    unmapped = checkpoint_to_parquet(
        filings.filter(col("company").isNotNull())
        .groupBy("company")
        .agg(count("*").alias("n_rows"))
        .join(tickers, "company", "left_anti")
        .withColumn("name", comparable_name(col("company"))),
        "unmapped_names",
    )
    candidates = tickers.groupBy(
        comparable_name(col("company")).alias("candidate")
    ).agg(F.min(struct("company", "ticker")).alias("label"))
    best_matches = find_nearest_names(
        unmapped.select("name").distinct(), candidates, bucket_size
    )
    return unmapped.join(best_matches, "name", "left").select(
        "company",
        "n_rows",
        col("label.company").alias("matched_company"),
        "label.ticker",
        "distance",
    )


def find_nearest_names(
    names: DataFrame, candidates: DataFrame, bucket_size: int
) -> DataFrame:
    """Return the minimum (``distance``, ``label``) per ``name``, among candidates within two edits."""
    names = names.withColumns({"bucket": lit(0), "rest": col("name")})
    candidates = candidates.withColumns({"bucket": lit(0), "rest": col("candidate")})
    pair_dfs = []
    while True:
        # Names are small but explode into many probes, so AQE would use too few partitions.
        repartitioned = names.repartition(get_shuffle_partitions(names.sparkSession))
        probes = _explode_into_buckets(repartitioned, _LENGTH_CHANGES)
        index_entries = _explode_into_buckets(candidates, _NO_LENGTH_CHANGES)
        ranked = top_per_key(
            index_entries, ["bucket"], ["label"], bucket_size + 1, "place"
        )
        top_entries = checkpoint_to_parquet(ranked, "names")
        capped_entries = top_entries.filter(col("place") <= bucket_size)
        # Without a hint, the planner assumes the probes are as small as the names and broadcasts them.
        capped_entries = capped_entries.hint(
            "broadcast" if can_broadcast(capped_entries) else "merge"
        )
        filtered_probes = _prefilter_by_buckets(
            probes, top_entries.filter(col("place") == 1)
        )
        pair_dfs.append(
            filtered_probes.join(capped_entries, "bucket").select(
                "name", "candidate", "label"
            )
        )
        oversized = top_entries.filter((col("place") > bucket_size) & col("divisible"))
        if oversized.isEmpty():
            break
        names = checkpoint_to_parquet(
            _prefilter_by_buckets(probes, oversized).join(
                oversized, "bucket", "left_semi"
            ),
            "names",
        )
        probed_buckets = checkpoint_to_parquet(
            names.select("bucket").distinct(), "buckets"
        )
        candidates = checkpoint_to_parquet(
            _prefilter_by_buckets(index_entries, probed_buckets).join(
                probed_buckets, "bucket", "left_semi"
            ),
            "names",
        )

    distance = levenshtein("name", "candidate", MAX_DISTANCE)
    return (
        reduce(DataFrame.unionByName, pair_dfs)
        .withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .groupBy("name")
        .agg(F.min(struct("distance", "label")).alias("best"))
        .select("name", "best.*")
    )


def _prefilter_by_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Prefilter ``df`` to the rows in ``buckets`` with a Bloom filter, allowing false positives.

    Most probes have no match, so this avoids shuffling them.
    """
    return apply_bloom_filter(df, col("bucket"), buckets.select("bucket"))


def _explode_into_buckets(
    df: DataFrame, length_changes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit one row per way to omit two segments of ``rest``; those segments become the new ``rest``.

    Segment boundaries are based on the candidate's length, so a misspelt name is probed with each
    of the ``length_changes`` that its edits may have made to the two segments.
    """
    omitted_pairs = combinations(range(_NUM_SEGMENTS), 2)
    choices = [
        [*segments, *changes]
        for segments, changes in product(omitted_pairs, length_changes)
    ]
    first_segment, second_segment, first_change, second_change = (
        col("choice")[index] for index in range(4)
    )
    remainder = col("rest")
    candidate_length = length(remainder) - first_change - second_change

    def segment_start(segment: Column) -> Column:
        return (segment * candidate_length / _NUM_SEGMENTS + 0.5).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return remainder.substr(start + 1, end - start)

    offsets = {
        "start_1": segment_start(first_segment),
        "end_1": segment_start(first_segment + 1) + first_change,
        "start_2": segment_start(second_segment) + first_change,
        "end_2": segment_start(second_segment + 1) + first_change + second_change,
    }
    start_1, end_1, start_2, end_2 = map(col, offsets)
    key_parts = [
        substring(lit(0), start_1),
        substring(end_1, start_2),
        substring(end_2, length(remainder)),
    ]
    return (
        df.withColumn(
            "choice", explode(from_json(lit(str(choices)), "array<array<int>>"))
        )
        .withColumns(offsets)
        .filter((candidate_length >= 0) & (start_1 <= end_1) & (start_2 <= end_2))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket",
                    candidate_length,
                    first_segment,
                    second_segment,
                    *key_parts
                ),
                "rest": concat(substring(start_1, end_1), substring(start_2, end_2)),
                "divisible": candidate_length > MAX_DISTANCE,
            }
        )
        .drop("choice", *offsets)
    )
