"""Tests for encoding, decoding and token counting against reference tokenizer libraries."""

import json
import pickle
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docketlake.llm import byte_bpe, queries
from docketlake.llm.batches import BoundedCache
from docketlake.llm.byte_bpe import pack_ids
from docketlake.llm.merging import MergeTable
from docketlake.llm.perfect_hash import PerfectHashTable
from docketlake.llm.splitting import SPLIT_PATTERN, PreTokenizer, split_passages
from docketlake.llm.token_counts import count_tokens
from tests.expected import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_document_texts,
    get_vocabulary_path,
    with_conflicting_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[5], generate_text(2000, seed=1) * 200]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None)
@given(st.dictionaries(st.binary(max_size=3), st.integers()), st.binary(max_size=3))
def test_perfect_hash_is_minimal_and_finds_only_stored_keys(entries, probe_key):
    table = PerfectHashTable(entries)
    assert len(table.keys) == max(len(entries), 1)
    assert all(table.get(key) == entries.get(key) for key in [*entries, probe_key])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True),
    st.lists(st.integers(0, 1), max_size=30),
)
def test_heap_merge_matches_naive_bpe_merge(pairs, word):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    expected = list(word)
    while candidates := [
        (ranks[p], index) for index, p in enumerate(pairwise(expected)) if p in ranks
    ]:
        rank, index = min(candidates)
        expected[index : index + 2] = [rank + 2]

    symbols = list(word)
    n_merges = MergeTable(ranks, range(2, 100)).merge(symbols)

    assert [symbol for symbol in symbols if symbol is not None] == expected
    assert len(word) - n_merges == len(expected)


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.text("as'1.<é  \n\u00a0\x1c", max_size=12), max_size=3))
def test_split_passages_preserves_pre_tokens(texts):
    pre_tokenize = PreTokenizer()
    passages_per_text = split_passages([text.encode() for text in texts]).to_pylist()
    assert [
        sum(map(pre_tokenize, passages), []) for passages in passages_per_text
    ] == list(map(pre_tokenize, texts))


def test_cache_respects_capacity_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(BoundedCache, "CAPACITY", 3)
    cache = pickle.loads(pickle.dumps(BoundedCache(len)))
    keys = ["a" * n for n in (1, 2, 3, 4, 1, 500)]
    assert [cache[key] for key in keys] == list(map(len, keys))
    assert len(cache) <= 3 and keys[-1] not in cache


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, ranks, library_ids):
    docs = with_conflicting_columns(documents(spark, TEXTS, ids=[None] * len(TEXTS)))
    result_df = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert to_multiset(result_df.select("ids", "decoded", "row")) == to_multiset(
        (pack_ids(library_ids(text or "")), (text or "").encode(), "my row")
        for text in TEXTS
    )


def test_encode_uses_custom_split_pattern(spark, ranks):
    pattern = r"\p{N}{1,3}|[^\s\p{N}]+ ?"
    reference_tokenizer = tiktoken.Encoding(
        "other", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = byte_bpe.encode(documents(spark, EDGE_CASE_TEXTS), ranks, pattern)
    expected = [
        (pack_ids(reference_tokenizer.encode_ordinary(text or "")),)
        for text in EDGE_CASE_TEXTS
    ]
    assert to_multiset(encoded_df.select("ids")) == to_multiset(expected)


def test_invalid_id_sequences_decode_to_null(spark, ranks):
    valid_ids = pack_ids([ranks[b"a"]])
    values = [
        None,
        b"abc",
        valid_ids + pack_ids([2**32 - 1]),
        pack_ids([len(ranks)]),
        valid_ids,
        b"",
    ]
    encoded_df = spark.createDataFrame(
        [(value,) for value in values], "ids binary"
    ).coalesce(1)
    decoded = [row["decoded"] for row in byte_bpe.decode(encoded_df, ranks).collect()]
    assert decoded == [None, None, None, None, b"a", b""]


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    # The malformed text is synthetic test data.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result_df = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert result_df.select("decoded").first()[0] == "a\ufffdb".encode()


def test_round_trip_query_returns_digests_for_every_document(
    spark, sample_tables, library_ids
):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        digests = (sha256(raw).hexdigest() for raw in (pack_ids(ids), text.encode()))
        return doc_id, len(ids), *digests

    rows = to_multiset(queries.bpe_round_trip(spark, sample_tables))
    assert rows == to_multiset(
        build_expected_row(*document)
        for document in load_document_texts(sample_tables).items()
    )


def count_reference_tokens(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    docs = with_conflicting_columns(documents(spark, TEXTS))
    counts_df = count_tokens(docs, get_vocabulary_path(name), limit=1)
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    ) == to_multiset(
        (
            doc_id,
            len((text or "").encode()),
            n := count_reference_tokens(tokenizer, text),
            n > 1,
        )
        for doc_id, text in enumerate(TEXTS)
    )


def test_token_counts_match_sentencepiece(spark, sample_tables):
    model_file = get_vocabulary_path("piece_bpe_32k.model")
    rng = random.Random(3)
    parts = [
        " ",
        "   ",
        " " * 7,
        "▁",
        "\n",
        "the",
        "é",
        "=",
        "<s>",
        "<0x41>",
        "\U000323b0",
    ]
    texts = [
        *TEXTS,
        *load_document_texts(sample_tables).values(),
        *(f"a{' ' * n}{suffix}" for n in range(70) for suffix in ("", "b", "1")),
        *("".join(rng.choices(parts, k=30)) for _ in range(500)),
    ]
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    counts_df = count_tokens(documents(spark, texts), model_file, limit=1)
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in enumerate(texts)
    )


def test_token_count_query_covers_every_document(spark, sample_tables):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    assert to_multiset(
        queries.compute_token_counts(spark, sample_tables)
    ) == to_multiset(
        (
            doc_id,
            len(text.encode()),
            n := count_reference_tokens(tokenizer, text),
            n > 2048,
        )
        for doc_id, text in load_document_texts(sample_tables).items()
    )


def test_rejects_model_with_bpe_dropout(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_vocabulary_path("word_bpe_49k.json")).read_text()
    )
    tokenizer_config["model"]["dropout"] = 0.5
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain BPE"):
        count_tokens(documents(spark, []), str(tmp_path / "random.json"), limit=1)


def test_empty_input_returns_no_rows(spark, ranks):
    docs = documents(spark, [])
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect() == []
    assert (
        count_tokens(docs, get_vocabulary_path("word_bpe_49k.json"), limit=1).collect()
        == []
    )
