"""Pack tokenized documents into training sequences with little padding.

``split_into_pieces`` tokenizes documents and splits only those that exceed the sequence capacity.
``pack_pieces`` packs the histogram of piece lengths and joins the patterns back on each piece's
length and rank within that length. ``assemble_sequences`` then concatenates the token ids, and
``pad_sequences`` pads them to the lengths a trainer accepts.
"""

from codecs import charmap_decode
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from docketlake.functions.arrays import let
from docketlake.llm.batches import map_chunks
from docketlake.llm.byte_bpe import ID_BYTES, count_ids, pack_ids
from docketlake.llm.corpus import sanitized_text
from docketlake.llm.merging import byte_alphabet
from docketlake.llm.pack_patterns import Slot, pack_shortest_first, assign_slots
from docketlake.llm.splitting import TextEncoder
from docketlake.operators.joins import lookup_join
from docketlake.sources.tables import create_local_dataframe
from docketlake.workspace import checkpoint_to_parquet

_SLOT_SCHEMA = StructType([StructField(name, LongType()) for name in Slot._fields])


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into non-overlapping pieces (doc_id, start, length, doc_tokens, ids).

    The full ``text`` is encoded as by the tokenizers library and ``end_id`` is appended, so a null
    or empty text yields only that id. Each row is a document, even with a null or duplicate id.
    Other columns are ignored. ``ids`` uses the binary format of ``byte_bpe``.
    """
    encoder = _DocumentEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)

    def split_ids(ids: Column) -> Column:
        def build_piece(start: Column) -> Column:
            first_byte = (start * ID_BYTES + 1).cast("int")
            return struct(
                start.alias("start"),
                least(count_ids(ids) - start, lit(capacity)).alias("length"),
                count_ids(ids).alias("doc_tokens"),
                substring(ids, first_byte, capacity * ID_BYTES).alias("ids"),
            )

        return transform(
            sequence(lit(0), count_ids(ids) - 1, lit(capacity)), build_piece
        )

    ids = map_chunks(
        docs.sparkSession, encoder, sanitized_text().cast("binary"), "binary"
    )
    return docs.withColumn("ids", ids).select(
        "doc_id", inline(let(col("ids"), split_ids))
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for pieces (doc_id, start, length, ...).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length
    are ordered by a hash of their values, so the result does not depend on partitioning. All
    columns are shuffled once. Only the histogram, of at most ``capacity`` rows, is collected.
    """
    df = checkpoint_to_parquet(
        pieces.select("length", struct("*").alias("piece")), "pieces"
    )
    histogram = dict(df.groupBy("length").count().collect())
    # At most two patterns per length, with at most sqrt(2 * capacity) lengths in each.
    patterns = pack_shortest_first(histogram, capacity)
    slots = create_local_dataframe(
        df.sparkSession, assign_slots(patterns), _SLOT_SCHEMA
    )
    rank_in_slot = col("rank") - col("first_rank")
    packed_piece = (
        col("piece")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", rank_in_slot, "repeats"),
        )
        .withField(
            "offset",
            col("first_offset") + rank_in_slot % col("repeats") * col("length"),
        )
    )
    return (
        _rank_within_length(df, histogram, capacity)
        .join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the unpadded ``ids`` and ``pieces`` (offset, doc_id, start) per ``sequence_id``."""
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "start", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def pad_sequences(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Pad ``ids`` to ``capacity``, unless the token count is already a power of two.

    Adds or replaces ``n_tokens``, the token count before padding. Null ``ids`` stay null and empty
    ones become all padding. No shuffle is performed, and other columns are preserved.
    """
    n_tokens = count_ids("ids")
    n_padding = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = substring(lit(pack_ids([pad_id] * capacity)), 1, n_padding * ID_BYTES)
    return sequences.withColumns({"ids": concat("ids", padding), "n_tokens": n_tokens})


def _rank_within_length(
    df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length.

    Lengths are skewed, as most pieces are full length. The n pieces of a length are ranked within
    sqrt(n) hash buckets, offset by cumulative bucket size, keeping windows to about sqrt(n) rows.
    """
    bucket_counts = ",".join(
        str(int(histogram.get(length, 1) ** 0.5)) for length in range(capacity + 1)
    )
    n_buckets = expr(f"array({bucket_counts})[int(length)]")
    bucket = pmod(xxhash64("piece.doc_id", "piece.start"), n_buckets)
    bucketed = df.withColumn("bucket", bucket)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    )
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    offsets = bucket_sizes.withColumn("before", cumulative_count - col("count"))
    bucket_window = Window.partitionBy("length", "bucket").orderBy(xxhash64("piece"))
    return lookup_join(
        bucketed,
        checkpoint_to_parquet(offsets, "rank_offsets"),
        ["length", "bucket"],
        spread_by=["piece.doc_id"],
    ).withColumn("rank", col("before") + row_number().over(bucket_window) - 1)


class _DocumentEncoder:
    """Encodes with the tokenizers library, caching by pre-token for plain byte-level tokenizers."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.is_byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self.specials = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self.alphabet = byte_alphabet()
        self.end = pack_ids([end_id])
        self.encode_plain = TextEncoder(self._encode_pre_token)

    def __call__(self, chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        plain_texts = [text for text in texts if self._is_plain(text)]
        ids_by_text = dict(
            zip(plain_texts, self.encode_plain(plain_texts).to_pylist(), strict=True)
        )
        encoded = (
            ids_by_text[text] if text in ids_by_text else self._encode_any(text)
            for text in texts
        )
        return pa.array([ids + self.end for ids in encoded], pa.binary())

    @cached_property
    def _model(self) -> Model:
        return self.tokenizer.model

    def _is_plain(self, text: bytes) -> bool:
        return self.is_byte_level and not any(token in text for token in self.specials)

    def _encode_any(self, text: bytes) -> bytes:
        return pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _encode_pre_token(self, pre_token: str) -> bytes:
        byte_level_text, _ = charmap_decode(pre_token.encode(), "strict", self.alphabet)
        return pack_ids([token.id for token in self._model.tokenize(byte_level_text)])
