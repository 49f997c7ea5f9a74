"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of length n, with means m and standard deviations s. Their
squared distance is at least the sum of n * ((m - m')^2 + (s - s')^2) (Hwang, Han and Ahn, 'A Fast
Nearest Neighbor Search Algorithm by Nonlinear Embedding'). The inner product equals
(|x|^2 + |y|^2 - |x - y|^2) / 2, so it is at most the sum of n * (m * m' + s * s'). Only pairs
whose upper bound reaches the query's k-th best score at every resolution are scored exactly.

Queries and candidates are both hash-partitioned into blocks, and each pair of blocks (a tile) is
searched independently. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from docketlake.llm.batches import ship_package
from docketlake.operators.ordering import top_per_key
from docketlake.sizing import get_shuffle_partitions
from docketlake.workspace import checkpoint_to_parquet

# Components per segment at each resolution; every length must divide the first.
SEGMENT_LENGTHS = (16, 4, 2)

# Below this squared norm, inner products cannot overflow a 64-bit integer.
_MAX_SQUARED_NORM = 9.2e18
# Bounds are padded by this fraction of the product of the norms to cover floating-point error.
_ROUNDING_MARGIN = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
# Batch sizes: queries and candidates per bound computation, and components per gather.
_QUERY_SLAB = 128
_CANDIDATE_SLAB = 2048
_GATHERED_COMPONENTS = 2**16


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of queries and candidates held in memory per tile."""

    queries: int = 8192
    candidates: int = 8192


def quantise(embedding: Column, scale: int) -> Column:
    """Map each component to floor(scale * x), or null if it is null, non-finite or overflows."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start
    at 1, candidates with the query's own id are excluded, and ties go to the smaller id. Shorter
    vectors are zero-padded, and rows are deduplicated by id, keeping the smallest vector. Rows are
    dropped if their id, vector or any component is null, or if their scores could overflow 64 bits.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_query_blocks = math.ceil(queries.count() / block_sizes.queries) or 1
    n_candidate_blocks = math.ceil(candidates.count() / block_sizes.candidates) or 1
    # A tile's cost is quadratic in its size, so partitions must not be coalesced by byte size.
    n_partitions = min(
        2 * n_query_blocks * n_candidate_blocks, get_shuffle_partitions(spark)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ):
        return (
            df.withColumn(
                block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
            )
            .withColumn(other_col, explode(sequence(lit(0), lit(n_other - 1))))
            .repartition(n_partitions, "row", "column")
            .groupBy("row", "column")
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k)

    top_k_per_tile = (
        group_by_tile(queries, "row", n_query_blocks, "column", n_candidate_blocks)
        .cogroup(
            group_by_tile(
                candidates, "column", n_candidate_blocks, "row", n_query_blocks
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = top_per_key(
        top_k_per_tile, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    deduplicated = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(col("vector").cast("array<bigint>")).alias("vector")
    )
    return checkpoint_to_parquet(deduplicated, "vectors")


class _Block(NamedTuple):
    """Vectors sorted by id, with their segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    statistics: list[np.ndarray]

    def part(self, rows: slice) -> "_Block":
        statistics = [level[rows] for level in self.statistics]
        return _Block(self.ids[rows], self.vectors[rows], statistics)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return rows whose inner products upper-bound those of ``vectors``, allowing for rounding."""
    segments = vectors.reshape(len(vectors), -1, length).astype(float)
    margin = np.sqrt(_ROUNDING_MARGIN * np.square(segments).sum((1, 2)))
    scale = math.sqrt(length)
    return np.column_stack([scale * segments.mean(2), scale * segments.std(2), margin])


def _build_block(table: pa.Table, width: int) -> _Block:
    table = table.sort_by("vec_id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), width), np.int64)
    vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    statistics = [segment_statistics(vectors, length) for length in SEGMENT_LENGTHS]
    return _Block(table["vec_id"].to_numpy(), vectors, statistics)


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(candidate_block):
        tables = (query_block, candidate_block)
        max_length = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
        )
        width = SEGMENT_LENGTHS[0] * (math.ceil(max_length / SEGMENT_LENGTHS[0]) or 1)
        queries, candidates = (_build_block(table, width) for table in tables)
        for start in range(0, len(query_block), _QUERY_SLAB):
            results.append(
                _search(queries.part(slice(start, start + _QUERY_SLAB)), candidates, k)
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _search(queries: _Block, candidates: _Block, k: int) -> np.ndarray:
    """Return the top-k matches as three rows: query ids, candidate ids and scores.

    Candidates are scanned in ascending id order, so the earlier candidate wins a tie.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), _NO_SCORE)
    for batch in map(candidates.part, _iter_growing_slices(len(candidates.ids), k)):
        coarse, *finer = zip(queries.statistics, batch.statistics, strict=True)
        rows, columns = np.nonzero(coarse[0] @ coarse[1].T >= thresholds[:, None])
        for left, right in finer:
            meets_threshold = (
                _inner_products(left, right, rows, columns) >= thresholds[rows]
            )
            rows = rows[meets_threshold]
            columns = columns[meets_threshold]
        scores = _pairwise_products(queries.vectors, batch.vectors, rows, columns)
        ids = batch.ids[columns]
        is_eligible = (scores > thresholds[rows]) & (ids != queries.ids[rows])

        top_k = np.hstack(
            [top_k, [rows[is_eligible], ids[is_eligible], scores[is_eligible]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _iter_growing_slices(n_rows: int, k: int) -> Iterator[slice]:
    """Yield slices of increasing size, starting small while there is no pruning threshold."""
    start = 0
    while start < n_rows:
        end = start + min(start + k + 1, _CANDIDATE_SLAB)
        yield slice(start, end)
        start = end


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given (row, column) pairs.

    When many pairs remain, one matrix multiplication is cheaper than gathering them.
    """
    if 16 * len(rows) > len(left) * len(right):
        return (left @ right.T).take(rows * len(right) + columns)
    return _pairwise_products(left, right, rows, columns)


def _pairwise_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    step = _GATHERED_COMPONENTS // left.shape[1] + 1
    for batch in (slice(start, start + step) for start in range(0, len(rows), step)):
        gathered = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *gathered)
    return products
