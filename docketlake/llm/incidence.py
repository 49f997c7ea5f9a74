"""Sparse document-shingle incidence matrix, pruned for a similarity join.

Three pruning steps preserve every match: identical rows are deduplicated, single-entry columns are
dropped as they add no overlap, and rows left with less than their minimum overlap are dropped.

Entries are shuffled as packed arrays, first into column blocks, where they are counted, and then
into row blocks. Texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from xxhash import xxh3_128_digest

from docketlake.llm.batches import iter_chunk_slices, ship_package
from docketlake.llm.shingles import compute_shingle_sets
from docketlake.session import temporary_settings
from docketlake.workspace import checkpoint_to_parquet

_ENTRIES_PER_BLOCK = 2**20
# A shingle is hot if it accounts for this fraction of all entries, so at most 2^20 can be hot.
_HOT_SHINGLE_FRACTION = 2**-20
# Hot shingle detection only counts shingles found in at least this many documents of a chunk.
_MIN_CHUNK_REPEATS = 4
# A column id is the bit length of the shingle's frequency, followed by this many bits of its hash.
_HASH_BITS = 57

_ENTRIES_SCHEMA = "block int, rows binary, columns binary"
_SHINGLE_STATS_SCHEMA = (
    "row_id long, doc_id long, size long, digest binary, shingle long, tally long"
)
_MATRIX_SCHEMA = "set_id long, size long, copies long, columns binary, prefix array<long>, anchor long"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of each size needs to match any other set."""
        return -(-self.percent * sizes // 100)

    def needed_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets of the given sizes to match."""
        return -(-self.percent * (sizes + other_sizes) // (100 + self.percent))


class IncidenceMatrix(NamedTuple):
    """Checkpointed tables that make up the incidence matrix.

    ``documents``: row_id, doc_id, size and digest of each document's shingle set.
    ``sets``: digest, set_id (its smallest row_id), size and copies of each non-empty set.
    ``matrix``: candidate sets with their shared ``columns``, rarest first. Matching sets have at
    least one ``prefix`` column in common and tend to have the same ``anchor``.
    """

    documents: DataFrame
    sets: DataFrame
    matrix: DataFrame


def build_incidence_matrix(
    rows: DataFrame, similarity: SimilarityConfig
) -> IncidenceMatrix:
    """Build the incidence matrix from ``with_row_ids`` output, in two passes over the texts."""
    spark = rows.sparkSession
    ship_package(spark)
    stats = checkpoint_to_parquet(
        _compute_shingle_stats(rows, similarity.words), "shingle_census"
    )
    documents = stats.filter("row_id IS NOT NULL").select(
        "row_id", "doc_id", "size", "digest"
    )
    sets = checkpoint_to_parquet(
        documents.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("row_id").alias("set_id"), count("*").alias("copies")),
        "shingle_sets",
    )
    n_entries = documents.agg(zeroifnull(F.sum("size"))).first()[0]
    hot_shingles = (
        stats.groupBy("shingle")
        .agg(F.sum("tally").alias("tally"))
        .filter(col("tally") >= n_entries * _HOT_SHINGLE_FRACTION)
        .toArrow()
        .sort_by("shingle")
    )
    partitioner = _EntryPartitioner(
        similarity,
        max(n_entries // _ENTRIES_PER_BLOCK + 1, spark.sparkContext.defaultParallelism),
        hot_shingles["shingle"].to_numpy(),
        hot_shingles["tally"].to_numpy(),
    )
    set_block = partitioner.row_block(col("set_id")).cast("int")
    matrix = (
        rows.select("row_id", "text")
        .mapInArrow(
            lambda batches: partitioner.to_column_blocks(batches), _ENTRIES_SCHEMA
        )
        .groupBy("block")
        .applyInArrow(
            lambda entries: partitioner.to_row_blocks(entries), _ENTRIES_SCHEMA
        )
        .groupBy("block")
        .cogroup(sets.withColumn("block", set_block).groupBy("block"))
        .applyInArrow(
            lambda entries, block_sets: partitioner.to_rows(entries, block_sets),
            _MATRIX_SCHEMA,
        )
    )
    # These shuffles are by far the largest, and their files are not needed after the checkpoint.
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return IncidenceMatrix(
            documents, sets, checkpoint_to_parquet(matrix, "incidence")
        )


def _compute_shingle_stats(rows: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per document, plus one count row per frequent shingle in each chunk."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in _iter_shingled_chunks(batches, shingle_size):
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            is_frequent = counts >= _MIN_CHUNK_REPEATS
            documents = {
                "row_id": chunk["row_id"],
                "doc_id": chunk["doc_id"],
                "size": list(map(len, sets)),
                "digest": list(map(xxh3_128_digest, sets)),
            }
            frequent = {"shingle": shingles[is_frequent], "tally": counts[is_frequent]}
            stats = pa.concat_tables(
                map(pa.table, (documents, frequent)), promote_options="default"
            )
            yield from stats.to_batches()

    return rows.select("row_id", "doc_id", "text").mapInArrow(
        compute_stats, _SHINGLE_STATS_SCHEMA
    )


def _iter_shingled_chunks(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield batch[chunk_slice], compute_shingle_sets(
                batch["text"][chunk_slice], shingle_size
            )


@dataclass(frozen=True)
class _EntryPartitioner:
    """Partitions matrix entries into blocks. Hot columns are partitioned by row to avoid skew."""

    similarity: SimilarityConfig
    n_blocks: int
    hot_shingles: np.ndarray
    hot_tallies: np.ndarray

    def row_block[Ids: (np.ndarray, Column)](self, row_ids: Ids) -> Ids:
        """Map row ids to blocks with a multiplicative hash that is identical in NumPy and Spark."""
        prime = 2**31 - 1
        return (row_ids % prime + prime) * 1_583_458_089 % prime % self.n_blocks

    def to_column_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk, sets in _iter_shingled_chunks(batches, self.similarity.words):
            rows = np.repeat(chunk["row_id"].to_numpy(), list(map(len, sets)))
            shingles = np.concatenate(sets)
            blocks = shingles % self.n_blocks
            is_hot = self._hot_tallies_of(shingles) > 0
            blocks[is_hot] = self.row_block(rows[is_hot])
            yield _pack_entries(blocks, rows, shingles)

    def to_row_blocks(self, entries: pa.Table) -> pa.Table:
        """Keep the entries of shared columns, renumbered so that rarer columns sort first."""
        rows, shingles = _unpack_entries(entries)
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        hot_counts = self._hot_tallies_of(distinct)
        frequencies = np.where(hot_counts > 0, hot_counts, counts)[inverse]
        is_shared = frequencies > 1
        magnitudes = np.frexp(frequencies[is_shared])[1].astype(np.int64)
        columns = magnitudes << _HASH_BITS | shingles[is_shared] & (1 << _HASH_BITS) - 1
        return pa.table(
            _pack_entries(self.row_block(rows[is_shared]), rows[is_shared], columns)
        )

    def to_rows(self, entries: pa.Table, sets: pa.Table) -> pa.Table:
        """Build matrix rows for sets with enough shared columns to reach their minimum overlap."""
        rows, columns = _unpack_entries(entries)
        order = np.argsort(rows)
        rows, columns = rows[order], columns[order]
        starts, ends = (
            np.searchsorted(rows, sets["set_id"], side) for side in ("left", "right")
        )
        slack = ends - starts - self.similarity.least_overlap(sets["size"].to_numpy())
        candidates = np.flatnonzero(slack >= 0)
        shared = [np.sort(columns[starts[i] : ends[i]]) for i in candidates]
        prefixes = [
            cols[: n + 1] for cols, n in zip(shared, slack[candidates], strict=True)
        ]
        return (
            sets.select(["set_id", "size", "copies"])
            .take(candidates)
            .append_column(
                "columns", pa.array([cols.tobytes() for cols in shared], pa.binary())
            )
            .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
            .append_column("anchor", pa.array(map(_select_anchor, shared), pa.int64()))
        )

    def _hot_tallies_of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.hot_shingles):
            return np.zeros_like(shingles)
        indices = np.searchsorted(self.hot_shingles, shingles) % len(self.hot_shingles)
        return self.hot_tallies[indices] * (self.hot_shingles[indices] == shingles)


def _select_anchor(columns: np.ndarray) -> int:
    """Return the first column with the same frequency magnitude as the row's median column."""
    magnitude = columns[len(columns) // 2] >> _HASH_BITS
    return int(columns[np.searchsorted(columns, magnitude << _HASH_BITS)])


def _pack_entries(
    blocks: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one record per block, preserving order so row id runs compress well."""
    order = np.sort(blocks << 32 | np.arange(len(blocks))) & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
    offsets = pa.py_buffer(
        (np.append(starts, len(order)) * rows.itemsize).astype(np.int32)
    )
    arrays = [
        pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
        for values in (rows[order], columns[order])
    ]
    block_ids = pa.array(blocks[order[starts]], pa.int32())
    return pa.record_batch([block_ids, *arrays], names=["block", "rows", "columns"])


def _unpack_entries(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = (
        b"".join(entries[name].to_pylist()) for name in ("rows", "columns")
    )
    return np.frombuffer(rows, np.int64), np.frombuffer(columns, np.int64)
