"""Byte-level BPE encoding and decoding from a rank file, matching tiktoken's output.

Token ids are packed into one binary value per document as little-endian uint32. This matches the
training shard format and lets Spark count, slice and hash them without a Python UDF.
"""

import base64
import struct
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from docketlake.llm.batches import map_chunks
from docketlake.llm.corpus import sanitized_text
from docketlake.llm.merging import MergeTable
from docketlake.llm.perfect_hash import PerfectHashTable
from docketlake.llm.splitting import SPLIT_PATTERN, TextEncoder

ID_BYTES = 4

Ranks = Mapping[bytes, int]


def read_ranks(rank_file: str) -> Ranks:
    """Read the token-to-rank mapping from a local ``.tiktoken`` file. Ranks are also token ids."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32."""
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in each value of a packed binary column."""
    return (length(ids) / ID_BYTES).cast("bigint")


def encode(
    docs: DataFrame, ranks: Ranks, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``, without a shuffle.

    Null or empty text yields no ids. Special-token strings are encoded as ordinary text.
    Rows are encoded independently, so duplicate rows and other columns are preserved.
    """
    encoder = _Encoder(ranks, split_pattern)
    text_bytes = sanitized_text().cast("binary")
    return docs.withColumn(
        "ids", map_chunks(docs.sparkSession, encoder, text_bytes, "binary")
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``ids``.

    The output is binary because a document fragment may end mid-character. It is null if ``ids``
    is null, has a length not divisible by ``ID_BYTES``, or contains an out-of-vocabulary id.
    """
    by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [by_id.get(token_id) for token_id in range(max(by_id) + 2)], pa.binary()
    )
    decoded = map_chunks(
        encoded.sparkSession, partial(_decode, tokens), col("ids"), "binary"
    )
    return encoded.withColumn("decoded", decoded)


class _Encoder:
    """Encoder that looks up pre-tokens in a perfect hash table and falls back to BPE merges."""

    def __init__(self, ranks: Ranks, split_pattern: str):
        self.vocabulary = PerfectHashTable(ranks)
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        merge_ranks = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.merges = MergeTable(merge_ranks, list(range(max(ranks.values()) + 1)))
        self.encode_texts = TextEncoder(self._encode_pre_token, split_pattern)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self.encode_texts(texts.to_pylist())

    def _encode_pre_token(self, pre_token: str) -> bytes:
        token_bytes = pre_token.encode()
        if (token_id := self.vocabulary.get(token_bytes)) is not None:
            return pack_ids([token_id])
        symbols = [self.byte_ids[byte] for byte in token_bytes]
        self.merges.merge(symbols)
        return pack_ids([symbol for symbol in symbols if symbol is not None])


def _decode(tokens: pa.Array, packed_ids: pa.Array) -> pa.Array:
    """Decode packed ids. Invalid rows become null via the null sentinel that ends ``tokens``."""
    unknown_id = len(tokens) - 1
    rows = [
        pack_ids([unknown_id]) if ids is None or len(ids) % ID_BYTES else ids
        for ids in packed_ids.to_pylist()
    ]
    ids = np.minimum(np.frombuffer(b"".join(rows), "<u4"), unknown_id)
    offsets = np.cumsum([0, *map(len, rows)]) // ID_BYTES
    token_lists = pa.ListArray.from_arrays(offsets, tokens.take(ids))
    return pc.binary_join(token_lists, pa.scalar(b""))
