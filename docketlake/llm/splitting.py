"""Split text into the pre-tokens that byte-level tokenizers encode independently."""

import re
import string
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from docketlake.llm.batches import BoundedCache

# Matches contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u036f]")
_IS_LETTER, _IS_VISIBLE, _IS_SPACE, _IS_STOP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        string.ascii_letters,
        string.printable.strip(),
        string.whitespace,
        ".,:;!?",
    )
)


class PreTokenizer:
    """A regex pre-tokenizer that produces the same matches as the tokenizer libraries.

    The regex module is several times faster than their splitter, but may use a newer Unicode
    version with more letters. Texts containing such recent characters fall back to the library.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self.fast = regex.compile(pattern)
        self.library = Split(Regex(pattern), "removed", invert=True)

    def __call__(self, text: str) -> list[str]:
        non_latin_chars = (
            () if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
        )
        if "Cn" not in map(unicodedata.category, non_latin_chars):
            return self.fast.findall(text, concurrent=False)
        return [pre_token for pre_token, _ in self.library.pre_tokenize_str(text)]


def split_passages(texts: list[bytes]) -> pa.ListArray:
    """Split a batch of UTF-8 texts at the pre-token boundaries detectable from ASCII bytes alone.

    With ``SPLIT_PATTERN``, the resulting passages yield the same pre-tokens as the full text. In
    Latin script, most passages are a single pre-token.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_letter = _IS_LETTER.take(data)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & is_letter[1:]
    # Do not treat a text's trailing space as the prefix of the next text's first word.
    is_start[text_starts - 1] = False
    is_start[1:-1] |= _IS_VISIBLE.take(data[:-1]) & _IS_SPACE.take(data[1:])
    is_start[1:-1] |= is_letter[:-1] & _IS_STOP.take(data[1:])
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    passages = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), passages)


class TextEncoder:
    """Encodes a batch of texts by applying a function to each pre-token, caching recent results."""

    def __init__(
        self, encode_pre_token: Callable[[str], bytes], pattern: str = SPLIT_PATTERN
    ):
        self.encode_pre_token = encode_pre_token
        self.split = PreTokenizer(pattern)
        self.cuts_passages = pattern == SPLIT_PATTERN
        self.recent = BoundedCache(
            self._encode_passage if self.cuts_passages else encode_pre_token
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        if self.cuts_passages:
            segments = split_passages(texts)
        else:
            segments = pa.array(
                [self.split(text.decode()) for text in texts], pa.list_(pa.string())
            )
        ids = self.recent.map(segments.values, pa.binary())
        return pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, ids), pa.scalar(b"")
        )

    def _encode_passage(self, passage: str) -> bytes:
        is_word = passage.removeprefix(" ").isalpha()
        if is_word or len(pre_tokens := self.split(passage)) == 1:
            return self.encode_pre_token(passage)
        return b"".join(map(self.recent.__getitem__, pre_tokens))
