"""Character folding for obfuscated spellings, so one lexicon entry matches every variant."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# Maps each letter to its Cyrillic and Greek homoglyphs, then leetspeak digits and symbols. The
# digit 1 can substitute for both i and l, so all three fold to i.
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ69",
    "h": "нһ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ2",
}

_SPACE, _INVISIBLE = ord(" "), 0
# Unicode planes above the first two have no cased letters, digits or punctuation to fold.
_FOLDED_CODE_POINTS = 0x20000


class FoldedText(NamedTuple):
    """Words delimited and padded by single spaces, with a mask of the original letters."""

    text: str
    was_letter: np.ndarray

    @property
    def n_words(self) -> int:
        return self.text.count(" ") - 1


def fold(text: str) -> FoldedText:
    """Fold case, width and ``HOMOGLYPHS``, drop invisible characters and collapse separators.

    Accents are preserved because they distinguish real words.
    """
    fold_table, is_letter = _build_folding_tables()
    codes = np.frombuffer(
        unicodedata.normalize("NFC", f" {text} ").encode("utf-32-le"), "<u4"
    )
    folded = fold_table.take(codes)
    if not folded.all():
        codes = codes[folded != _INVISIBLE]
        folded = folded[folded != _INVISIBLE]
    keep = folded != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    return FoldedText(
        folded[keep].tobytes().decode("utf-32-le"), is_letter.take(codes)[keep]
    )


@cache
def _build_folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's folded value and whether it is a letter."""
    canonical = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> int:
        normalized = unicodedata.normalize("NFKC", character)
        if len(normalized) == 1 and character not in canonical:
            character = normalized
        character = character.lower()[0]
        category = unicodedata.category(
            character := canonical.get(character, character)
        )
        if category == "Cf":
            return _INVISIBLE
        return ord(character) if category[0] in "LMN" else _SPACE

    characters = list(map(chr, range(_FOLDED_CODE_POINTS)))
    fold_table = np.arange(0x110000, dtype="<u4")
    is_letter = np.ones(0x110000, bool)
    fold_table[:_FOLDED_CODE_POINTS] = list(map(fold_character, characters))
    is_letter[:_FOLDED_CODE_POINTS] = [
        not c.isnumeric() and c not in "@$ " for c in characters
    ]
    return fold_table, is_letter & (fold_table != _SPACE)
