"""Tests that sequence packing preserves all token IDs, with no gaps and little padding."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketlake.llm import packing, queries
from docketlake.llm.byte_bpe import pack_ids
from docketlake.llm.pack_patterns import pack_shortest_first
from tests.expected import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_document_texts,
    get_vocabulary_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def placed_pieces(docs):
    return packing.pack_pieces(
        queries.build_checksummed_pieces(docs), queries.SEQUENCE_TOKENS
    )


def get_sequence_lengths(pieces, capacity):
    """Return sequence lengths, asserting consecutive IDs, contiguous offsets and no overflow."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 20)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)

    patterns = pack_shortest_first(histogram, 24)

    assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(
        pack_lengths
    )
    assert len(patterns) <= 2 * len(histogram)


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError, match="does not suit"):
        pack_shortest_first({9: 1}, 8)


def test_edge_case_documents_round_trip_through_packing(
    strained_spark, tokenizer_file, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, seed=1),
        *["the same length"] * 100,
    ]
    docs = with_conflicting_columns(documents(strained_spark, texts))
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs, tokenizer_file, 64, end_id=0), 64
    )

    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df).collect():
        end_offsets = [4 * piece["offset"] for piece in sequence["pieces"][1:]] + [None]
        for (offset, doc_id, start), end in zip(sequence["pieces"], end_offsets):
            pieces_by_doc[doc_id][start] = sequence["ids"][4 * offset : end]

    get_sequence_lengths(packed_df.collect(), 64)
    for doc_id, text in enumerate(texts):
        assert b"".join(
            ids for _, ids in sorted(pieces_by_doc[doc_id].items())
        ) == pack_ids(ids_of(text))


def test_packing_duplicates_and_null_ids_is_independent_of_partitioning(spark):
    docs = documents(
        spark, ["a b", "a b", "c d", None, "e"] * 3, ids=[1, 1, 1, None, None] * 3
    )
    pieces = placed_pieces(docs).collect()
    assert get_sequence_lengths(pieces, 1024) == [3 * (3 + 3 + 3 + 1 + 2)]
    assert to_multiset(placed_pieces(docs.repartition(3))) == to_multiset(pieces)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    padded_lengths = {0: 8, 1: 1, 2: 2, 3: 8, 4: 4, 7: 8, 8: 8}
    rows = [*((pack_ids([5] * n),) for n in padded_lengths), (None,)]
    padded_df = packing.pad_sequences(
        spark.createDataFrame(rows, "ids binary"), 8, pad_id=9
    )
    expected = [
        (pack_ids([5] * n + [9] * (padded_length - n)), n)
        for n, padded_length in padded_lengths.items()
    ]
    assert to_multiset(padded_df) == to_multiset([*expected, (None, None)])


def test_empty_input_returns_no_pieces(spark):
    assert placed_pieces(documents(spark, [])).collect() == []


def test_pack_documents_packs_each_token_once_with_little_padding(
    spark, sample_tables, ids_of
):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in load_document_texts(sample_tables).items()
    }
    pieces = queries.pack_documents(spark, sample_tables).collect()
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            pack_ids(ids_by_doc[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
