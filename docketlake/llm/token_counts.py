"""Count BPE tokens for a tokenizers or sentencepiece model without producing token ids."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docketlake.llm.batches import BoundedCache, map_chunks
from docketlake.llm.corpus import sanitized_text
from docketlake.llm.merging import MergeTable

# With these settings, the token count is no longer the number of symbols minus merges.
_UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "unk_token",
    "byte_fallback",
    "ignore_merges",
    "continuing_subword_prefix",
)
_UNSUPPORTED_TOKEN_SETTINGS = ("normalized", "single_word", "lstrip", "rstrip")
# Matches a sentencepiece word together with its leading whitespace markers.
_SPACED_WORD = re.compile("▁*[^▁]+|▁+")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Add or replace ``n_bytes``, ``n_tokens`` and ``over_limit``, computed on the full ``text``.

    ``tokenizer_file`` is read once on the driver, as a sentencepiece model if it ends in ``.model``
    and as a tokenizers file otherwise. No special tokens, truncation or padding are applied. A
    special token in the input is plain text for sentencepiece and one token for tokenizers. Null
    text is treated as empty. Rows are counted independently without a shuffle, so duplicate rows
    and other columns are preserved.
    """
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        counter = _PieceCounter(path.read_bytes())
    else:
        counter = _TokenCounter(path.read_text("utf-8"))
    n_tokens = map_chunks(docs.sparkSession, counter, sanitized_text(), "bigint")
    return docs.withColumns(
        {"n_bytes": octet_length(sanitized_text()).cast("bigint"), "n_tokens": n_tokens}
    ).withColumn("over_limit", col("n_tokens") > limit)


class _TokenCounter:
    """Count tokens word by word, using a tokenizers file's normalizer, pre-tokenizer and merges."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        if (
            model["type"] != "BPE"
            or tokenizer.pre_tokenizer is None
            or any(model.get(name) for name in _UNSUPPORTED_MODEL_SETTINGS)
            or any(
                token[name]
                for token in added_tokens
                for name in _UNSUPPORTED_TOKEN_SETTINGS
            )
        ):
            raise ValueError("Token counts need a plain BPE model with a pre-tokenizer")

        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.symbols = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            {
                (self.symbols[a], self.symbols[b]): rank
                for rank, (a, b) in enumerate(pairs)
            },
            [self.symbols[a + b] for a, b in pairs],
        )
        self.drops_white_space = self._words("a \t\n\v\f\rb") == ["a", "b"]
        self.passage_counts = BoundedCache(self._count_passage)
        self.word_counts = BoundedCache(self._count_word)

    def __call__(self, texts: pa.Array) -> pa.Array:
        split_texts = [self.special.split(text) for text in texts.to_pylist()]
        if self.drops_white_space:
            passages = pc.ascii_split_whitespace(
                [" ".join(parts) for parts in split_texts]
            )
        else:
            passages = pa.array(split_texts)
        counts = self.passage_counts.map(passages.values, pa.int64())
        n_regular_tokens = np.diff(np.append(0, np.cumsum(counts))[passages.offsets])
        return pa.array(n_regular_tokens + [len(parts) - 1 for parts in split_texts])

    def _count_passage(self, passage: str) -> int:
        return sum(map(self.word_counts.__getitem__, self._words(passage)))

    def _words(self, passage: str) -> list[str]:
        if self.normalizer is not None:
            passage = self.normalizer.normalize_str(passage)
        return [word for word, _ in self.splitter.pre_tokenize_str(passage)]

    def _count_word(self, word: str) -> int:
        char_ids = map(self.symbols.get, [*word[:-1], word[-1] + self.word_end])
        symbols = [symbol for symbol in char_ids if symbol is not None]
        return len(symbols) - self.merges.merge(symbols)


class _PieceCounter:
    """Count tokens word by word, using a sentencepiece model's normalizer and merges."""

    def __init__(self, model_proto: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        self.symbols = symbols = dict(zip(model.id_to_piece(ids), ids, strict=True))
        scores = dict(zip(symbols, model.get_score(ids), strict=True))
        # BPE scores are negated ranks, whereas other model types store log probabilities.
        if not (
            all(score.is_integer() for score in scores.values())
            and all(map(_SPACED_WORD.fullmatch, symbols))
            and model.is_byte(model.piece_to_id("<0x00>"))
        ):
            raise ValueError(
                "Token counts need a plain BPE model of words, with byte fallback"
            )

        # Whitespace pieces tie on score. Rank longer ones first so merging proceeds left to right.
        pieces = sorted(symbols, key=lambda piece: (-scores[piece], -len(piece)))
        ranks = {
            (symbols[piece[:split_idx]], symbols[piece[split_idx:]]): rank
            for rank, piece in enumerate(pieces)
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in symbols and piece[split_idx:] in symbols
        }
        self.merges = MergeTable(ranks, [symbols[piece] for piece in pieces])
        self.word_counts = BoundedCache(self._count_word)

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = (
            _SPACED_WORD.findall(self.model.normalize(t)) for t in texts.to_pylist()
        )
        counts = [sum(map(self.word_counts.__getitem__, words)) for words in word_lists]
        return pa.array(counts, pa.int64())

    def _count_word(self, word: str) -> int:
        """Count a word's tokens. Unknown characters never merge and count as one token per byte."""
        n_initial = sum(
            1 if char in self.symbols else len(char.encode()) for char in word
        )
        return n_initial - self.merges.merge(list(map(self.symbols.get, word)))
