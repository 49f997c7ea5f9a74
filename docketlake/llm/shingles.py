"""Compute 64-bit word shingle hashes for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text to complete a short text's only shingle and keep shingles within one text.
    starts = np.cumsum(word_counts + width) - word_counts - width
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    signed = hashes.view(np.int64)
    return [
        _deduplicate_sorted(signed[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_indices, minlength=len(texts)
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
