"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Multiplying the incidence matrix by its transpose gives the overlap of every document pair. Rows
are partitioned into blocks of bounded size, and each pair of blocks forms a tile. A row is sent
only to tiles where it can reach the minimum overlap for its size. Each tile computes its overlaps,
filters out pairs below the threshold, and emits one row per document instead of one per pair.

Similar rows are co-located in a bucket (``zone``) of one block, or several for a large group.
Counting all edges among g near duplicates takes a dense product with g^2 cells. Finding only the
groups avoids this by skipping rows already known to be connected. Exact duplicates add no cost,
because they collapse into one row. Shingles are compared by 57-bit hashes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docketlake.llm.corpus import with_row_ids, exclude_rows
from docketlake.llm.incidence import SimilarityConfig, build_incidence_matrix
from docketlake.llm.sparse_product import label_connected_components, count_overlaps
from docketlake.operators.graph import connected_components
from docketlake.operators.joins import lookup_join
from docketlake.sizing import get_shuffle_partitions
from docketlake.workspace import checkpoint_to_parquet

BLOCK_ROWS = 1024
# Rows with more shingles than this count proportionally more toward the block size.
_SHINGLES_PER_ROW = 512
_TILE_RESULT_SCHEMA = "set_id long, root long, n_links long"

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id AND links.other != one) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts direct
    matches, including exact duplicates. Null, empty and blank texts have no shingles and match
    nothing. Rows with the same id and text count as one document, and null ids sort last. Other
    columns are ignored.
    """
    groups = _assign_groups(with_row_ids(docs), similarity, block_rows, _find_all_edges)
    return groups.selectExpr(
        "doc_id", "n_shingles", "head.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``."""
    rows = with_row_ids(docs)
    groups = _assign_groups(rows, similarity, block_rows, _find_spanning_edges)
    return exclude_rows(rows, groups.filter("row_id != head.row_id"))


def _assign_groups(
    rows: DataFrame, similarity: SimilarityConfig, block_rows: int, find_edges: Callable
) -> DataFrame:
    """Return each document with its edge count and its group's representative (``head``)."""
    documents, sets, matrix = build_incidence_matrix(rows, similarity)
    edges = find_edges(matrix, similarity, block_rows)
    matched_sets = checkpoint_to_parquet(
        sets.join(
            edges.groupBy("set_id").agg(F.sum("n_links").alias("n")), "set_id", "left"
        )
        .filter("n > 0 OR copies > 1")
        .join(_find_components(edges), "set_id", "left")
        .select(
            "digest",
            coalesce("component", "set_id").alias("component"),
            (zeroifnull("n") + col("copies") - 1).alias("n_links"),
        ),
        "linked_sets",
    )
    members = checkpoint_to_parquet(
        lookup_join(documents, matched_sets, ["digest"], ["row_id"], "inner"), "members"
    )
    doc_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "row_id")
    representatives = checkpoint_to_parquet(
        members.groupBy("component").agg(F.min(doc_key).alias("head")), "heads"
    )
    assignments = lookup_join(
        members.drop("doc_id", "size", "digest"),
        representatives,
        ["component"],
        ["row_id"],
    )
    return documents.join(assignments, "row_id", "left").select(
        "row_id",
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("head", doc_key).alias("head"),
        zeroifnull("n_links").alias("n_links"),
    )


def _find_components(tile_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each matched set, except the lowest id in each component."""
    edges = tile_edges.selectExpr("set_id AS a", "root AS b")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _find_all_edges(
    matrix: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    return _multiply(
        _assign_buckets(matrix, block_rows), similarity, col("partner.n_parts")
    )


def _find_spanning_edges(
    matrix: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Find a subset of edges that yields the same connected components as the full graph.

    The first pass compares all rows with each bucket's first block, connecting most of a large
    group. The second compares the remaining rows, skipping pairs in the same large component.
    """
    bucketed = _assign_buckets(matrix, block_rows)
    all_parts = col("partner.n_parts")
    first_pass = _multiply(
        bucketed, similarity, when(col("part") == 0, all_parts).otherwise(1)
    )
    remaining = bucketed.filter("part > 0")
    if remaining.isEmpty():
        return first_pass

    remaining = checkpoint_to_parquet(
        remaining.select(matrix.columns).join(
            _find_components(first_pass), "set_id", "left"
        ),
        "rest",
    )
    oversized = _find_oversized_keys(
        remaining.filter("component IS NOT NULL"), "component", block_rows
    )
    anchor = when(col("is_connected"), xxhash64("component")).otherwise(col("anchor"))
    regrouped = (
        lookup_join(remaining, oversized, ["component"], ["set_id"])
        .withColumn("is_connected", isnotnull("n_parts"))
        .withColumn("anchor", anchor)
        .drop("n_parts")
    )
    is_same_component = col("is_connected") & (col("partner") == col("zone"))
    second_pass = _multiply(
        _assign_buckets(regrouped, block_rows),
        similarity,
        when(~is_same_component, all_parts),
    )
    return first_pass.unionByName(second_pass)


def _row_block_fraction(block_rows: int) -> Column:
    """Return the fraction of a block that a row occupies."""
    return greatest(col("size") / _SHINGLES_PER_ROW, lit(1)) / block_rows


def _find_oversized_keys(matrix: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Return the ``key`` values that need multiple blocks, with their block count (``n_parts``)."""
    sizes = matrix.groupBy(key).agg(
        ceil(F.sum(_row_block_fraction(block_rows))).alias("n_parts")
    )
    return checkpoint_to_parquet(sizes.filter("n_parts > 1"), "large_zones")


def _assign_buckets(matrix: DataFrame, block_rows: int) -> DataFrame:
    """Add a bucket (``zone``: key, n_parts) and block (``part``). Rare anchors share buckets."""
    oversized = _find_oversized_keys(matrix, "anchor", block_rows)
    sized = lookup_join(matrix, oversized, ["anchor"], ["set_id"])
    is_shared = isnull("n_parts")
    n_shared = (
        int(
            sized.filter(is_shared)
            .agg(F.sum(_row_block_fraction(block_rows)))
            .first()[0]
            or 0
        )
        + 1
    )
    key = when(is_shared, pmod("anchor", lit(n_shared))).otherwise(col("anchor"))
    bucket = struct(key.alias("key"), coalesce("n_parts", lit(1)).alias("n_parts"))
    return sized.withColumns(
        {"zone": bucket, "part": pmod(xxhash64("set_id"), bucket["n_parts"])}
    )


def _find_candidate_buckets(bucketed: DataFrame) -> DataFrame:
    """Apply prefix filtering: find the buckets where each set shares a prefix column."""
    postings = bucketed.select("set_id", "zone", explode("prefix").alias("column"))
    inverted_index = checkpoint_to_parquet(
        postings.groupBy("column", "zone")
        .count()
        .groupBy("column")
        .agg(
            sort_array(collect_list("zone")).alias("partners"),
            F.sum("count").alias("n"),
        )
        .filter("n > 1")
        .drop("n"),
        "prefix_columns",
    )
    return (
        lookup_join(
            postings.drop("zone"), inverted_index, ["column"], ["set_id"], "inner"
        )
        .select("set_id", "partners")
        .distinct()
        .groupBy("set_id")
        .agg(array_distinct(flatten(collect_list("partners"))).alias("partners"))
    )


def _multiply(
    bucketed: DataFrame, similarity: SimilarityConfig, n_probe_blocks: Column
) -> DataFrame:
    """Return the edge count and local component ``root`` of each matched set in each tile.

    Each row probes the first ``n_probe_blocks`` blocks of each ``partner`` bucket; null means none.
    """
    block = xxhash64("zone", "part")
    other = xxhash64("partner", "other_part")
    tile_cols = {
        "block": block,
        "low": least(block, other),
        "high": greatest(block, other),
    }
    return checkpoint_to_parquet(
        bucketed.join(_find_candidate_buckets(bucketed), "set_id")
        .withColumn("partner", explode("partners"))
        .withColumn("other_part", explode(sequence(lit(0), n_probe_blocks - 1)))
        .withColumns(tile_cols)
        .select("set_id", "size", "copies", "columns", *tile_cols)
        # A tile's cost is quadratic in its bytes, so AQE must not coalesce partitions by size.
        .repartition(get_shuffle_partitions(bucketed.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compute_tile_edges(tile, similarity), _TILE_RESULT_SCHEMA
        ),
        "links",
    )


def _compute_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("set_id")
    set_ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    rows = [np.frombuffer(columns, np.int64) for columns in tile["columns"].to_pylist()]
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    overlaps = count_overlaps([rows[i] for i in left], [rows[i] for i in right])

    adjacency = np.empty(overlaps.shape, bool)
    for i, row_index in enumerate(left):
        meets_threshold = overlaps[i] >= similarity.needed_overlap(
            sizes[row_index], sizes[right]
        )
        adjacency[i] = meets_threshold & (right != row_index)
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] = np.einsum("ij,j->i", adjacency, copies[right])
    n_links[right] = np.einsum("ij,i->j", adjacency, copies[left])
    src, dst = np.nonzero(adjacency)
    roots = set_ids[label_connected_components(len(tile), left[src], right[dst])]
    return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
