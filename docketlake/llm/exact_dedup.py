"""Exact deduplication by deterministic content ids, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted and assigned integer ids. Adjacent ids are
then paired and assigned new ids the same way, level by level, until each document has a single id.
Ids come from comparing values, so equal content ids guarantee equal texts; hashes are used only
for partitioning. Each shuffled row holds at most one block, regardless of document length.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    greatest,
    isnull,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    rank,
    replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from docketlake.functions.arrays import let
from docketlake.llm.corpus import with_row_ids, exclude_rows
from docketlake.operators.joins import lookup_join, salts_per_key
from docketlake.workspace import checkpoint_to_parquet

WHITE_SPACE = " \t\n\v\f\r"
BLOCK_BYTES = 2048

# Number of sort buckets. A value's id encodes its bucket and its rank within that bucket.
_NUM_BUCKETS = 2**24

DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normalised ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""


def find_duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared with ``WHITE_SPACE`` removed, so null, empty and blank texts form one group.
    Each group keeps the text with the most code points, breaking ties by smallest id, nulls last.
    Rows with the same id and text count as one document. Other columns are ignored.
    """
    return _find_duplicate_groups(with_row_ids(docs), block_bytes).drop("row_id")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows of ``docs`` that ``find_duplicate_groups`` keeps, with all their columns."""
    rows = with_row_ids(docs)
    return exclude_rows(
        rows, _find_duplicate_groups(rows, block_bytes).filter("NOT kept")
    )


def _find_duplicate_groups(rows: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = _compute_content_ids(rows, block_bytes)
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "row_id")
    groups = content_ids.groupBy("level", "name").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    duplicates = checkpoint_to_parquet(groups.filter("group_size > 1"), "copy_groups")
    is_unique = isnull("keeper")
    return lookup_join(
        content_ids, duplicates, ["level", "name"], spread_by=["row_id"]
    ).select(
        "row_id",
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keeper.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("keeper.row_id") == col("row_id"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _compute_content_ids(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each document to a single id (``name``) and the ``level`` at which it was assigned."""
    nodes = _split_into_blocks(rows, block_bytes)
    roots_by_level = []
    for level in count():
        value_ids = _assign_value_ids(nodes)
        roots = value_ids.filter("width = 1")
        roots_by_level.append(roots.select("doc.*", "name", lit(level).alias("level")))
        pending = value_ids.filter("width > 1")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, roots_by_level)
        nodes = _pair_adjacent_ids(pending)


def _split_into_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: ``doc``, ``width`` (block count), ``position`` and ``value``."""
    normalized = reduce(replace, map(lit, WHITE_SPACE), col("text")).cast("binary")

    def split_content(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(content, start, block_bytes))

    doc = struct(
        "row_id", "doc_id", "n_chars", unhex(sha2("content", 256)).alias("digest")
    )
    n_blocks = greatest(ceil(length("content") / block_bytes), lit(1))
    return (
        rows.withColumns({"n_chars": length("text"), "content": normalized})
        .select(doc.alias("doc"), n_blocks.alias("width"), "content")
        .select(
            "doc",
            "width",
            posexplode(let(col("content"), split_content)).alias("position", "value"),
        )
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level. An unpaired last id gets a null ``right``."""
    is_left = col("position") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    return value_ids.groupBy(
        "doc",
        ceil(col("width") / 2).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(pair.alias("value"))


def _assign_value_ids(nodes: DataFrame) -> DataFrame:
    """Replace each ``value`` with a collision-free id (``name``), in one shuffle.

    Hot values are salted across several buckets and get a different id in each. One row per
    bucket retains the value in ``witness``, which is then used to merge those few ids.
    """
    n_salts = salts_per_key(nodes, ["value"])
    has_hot_values = n_salts is not None
    n_salts = n_salts if has_hot_values else lit(1)
    salt = pmod(xxhash64("doc.row_id", "position"), n_salts)
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    is_first_occurrence = rank().over(bucket_window) == row_number().over(bucket_window)
    stride = lit(_NUM_BUCKETS).cast("bigint")
    value_ids = checkpoint_to_parquet(
        nodes.withColumn(
            "bucket", pmod(xxhash64("value", salt), lit(_NUM_BUCKETS))
        ).select(
            "doc",
            "width",
            "position",
            (col("bucket") + dense_rank().over(bucket_window) * stride).alias("name"),
            when(is_first_occurrence & (n_salts > 1), col("value")).alias("witness"),
        ),
        "names",
    )
    if not has_hot_values:
        return value_ids.drop("witness")
    return (
        value_ids.join(broadcast(_unify_salted_ids(value_ids)), "name", "left")
        .withColumn("name", coalesce("united", "name"))
        .drop("witness", "united")
    )


def _unify_salted_ids(value_ids: DataFrame) -> DataFrame:
    """Map each salted id to a canonical id: at most 256 rows plus two per shuffle partition."""
    canonical_id = F.min("name").over(Window.partitionBy("witness"))
    return checkpoint_to_parquet(
        value_ids.filter("witness IS NOT NULL").select(
            "name", canonical_id.alias("united")
        ),
        "names",
    )
