"""Block products of a sparse binary matrix, and connected components of the resulting graph."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from docketlake.llm.batches import slice_by_weight

# Counting one pair of entries costs about as much as this many cells of a dense product.
_CELLS_PER_PAIR = 512
_DENSE_SLAB_COLUMNS = 1024
_PAIRS_PER_BATCH = 2**20


class _Entries(NamedTuple):
    """The nonzero entries of a block in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray

    def within(self, selected_columns: np.ndarray) -> "_Entries":
        """Return the entries in ``selected_columns``, with the columns reindexed from 0."""
        indices = np.searchsorted(selected_columns, self.columns)
        is_selected = np.append(selected_columns, -1)[indices] == self.columns
        return _Entries(self.rows[is_selected], indices[is_selected])


def count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count shared columns for each pair of rows, given as distinct, non-negative column indices.

    Sparse columns are counted pair by pair. The rest use tiled dense matrix multiplication.
    """
    counts = np.zeros((len(left), len(right)), np.int32)
    if not counts.size:
        return counts
    blocks = [_sort_entries_by_column(left), _sort_entries_by_column(right)]
    left_cols, left_counts = np.unique(blocks[0].columns, return_counts=True)
    right_cols, right_counts = np.unique(blocks[1].columns, return_counts=True)
    shared_cols, left_idx, right_idx = np.intersect1d(
        left_cols, right_cols, assume_unique=True, return_indices=True
    )
    is_dense = (
        left_counts[left_idx] * right_counts[right_idx] * _CELLS_PER_PAIR > counts.size
    )
    _add_dense(counts, *(block.within(shared_cols[is_dense]) for block in blocks))
    _add_sparse(counts, *(block.within(shared_cols[~is_dense]) for block in blocks))
    return counts


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _sort_entries_by_column(rows: Sequence[np.ndarray]) -> _Entries:
    columns = np.concatenate(rows)
    order = np.argsort(columns)
    row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), list(map(len, rows)))
    return _Entries(row_indices[order], columns[order])


def _add_dense(counts: np.ndarray, left: _Entries, right: _Entries) -> None:
    def build_tile(block: _Entries, n_rows: int, start: int) -> np.ndarray:
        entry_slice = slice(
            *np.searchsorted(block.columns, [start, start + _DENSE_SLAB_COLUMNS])
        )
        tile = np.zeros((_DENSE_SLAB_COLUMNS, n_rows), np.float32)
        tile[block.columns[entry_slice] - start, block.rows[entry_slice]] = 1
        return tile

    for start in range(0, left.columns.max(initial=-1) + 1, _DENSE_SLAB_COLUMNS):
        product = build_tile(left, counts.shape[0], start).T @ build_tile(
            right, counts.shape[1], start
        )
        counts += product.astype(np.int32)


def _add_sparse(counts: np.ndarray, left: _Entries, right: _Entries) -> None:
    col_counts = np.bincount(right.columns)
    col_starts = (np.cumsum(col_counts) - col_counts)[left.columns]
    n_matches = col_counts[left.columns]
    for batch in slice_by_weight(n_matches, _PAIRS_PER_BATCH):
        repeats = n_matches[batch]
        right_indices = np.repeat(
            col_starts[batch] - np.cumsum(repeats) + repeats, repeats
        )
        right_indices += np.arange(len(right_indices))
        row_starts = left.rows[batch] * np.int64(counts.shape[1])
        flat_indices = np.repeat(row_starts, repeats) + right.rows[right_indices]
        np.add.at(counts.ravel(), flat_indices, np.int32(1))
