"""Rules that detect identifiers by regex and proximity to a preceding keyword."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    when,
)

from docketlake.functions.text import may_contain_any, lower_for_search

# Java measures a lookbehind in code points, rather than UTF-16 code units, only if the pattern
# itself contains a supplementary (non-BMP) character. This range's upper bound provides one.
_ANY_CODE_POINT = "[\\x00-\U0010ffff]"


def with_word_boundaries(pattern: str) -> str:
    """Capture ``pattern`` as group 1, with no adjacent ASCII letter, digit or underscore."""
    return rf"(?<!\w)({pattern})(?!\w)"


@dataclass(frozen=True)
class IdentifierRule:
    """Rule matching values that end at most ``max_distance`` code points after a keyword ends.

    Keyword matching is ASCII case-insensitive and includes substrings of words. In tabular data,
    a keyword in the column name counts as a keyword in the cell.
    """

    name: str
    value_pattern: str
    keywords: tuple[str, ...]
    max_distance: int

    def __post_init__(self) -> None:
        if not self.keywords or not all(self.keywords):
            raise ValueError("An identifier rule needs keywords, and none may be empty")
        if self.max_distance < 1:
            raise ValueError("The distance of an identifier rule must be at least 1")

    @property
    def pattern(self) -> str:
        """A regex whose matches end with the identifier value, captured as group 1.

        It searches for values only shortly after a keyword or the previous match, skipping most
        of the text. The lookbehind then checks the exact distance.
        """
        start = rf"(?i:{self._any_keyword}|\G(?!\A))"
        gap = f"(?s:.{{0,{self.max_distance}}}?)"
        proximity_check = (
            f"(?<=(?i:{self._any_keyword}){_ANY_CODE_POINT}{{1,{self.max_distance}}})"
        )
        return start + gap + with_word_boundaries(self.value_pattern) + proximity_check

    @property
    def _any_keyword(self) -> str:
        return "|".join(map(re.escape, self.keywords))

    def may_match(self, text: Column) -> Column:
        """Return a cheap prefilter that rules out text containing none of the keywords."""
        return may_contain_any(lower_for_search(text), self.keywords)

    def find_all(self, text: Column) -> Column:
        """Extract all matching values from plain text, in order."""
        return regexp_extract_all(text, lit(self.pattern), 1)

    def strides(self, text: Column) -> Column:
        """Return the delta-encoded end offsets of the ``find_all`` values, in code points."""
        segments = regexp_extract_all(text, lit(rf"\G(?s:.*?){self.pattern}"), 0)
        return transform(segments, lambda segment: length(segment))

    def count_in_text(self, text: Column) -> Column:
        """Count the matches in plain text, returning 0 for null."""
        return when(
            self.may_match(text), regexp_count(text, lit(self.pattern))
        ).otherwise(0)

    def count_in_cell(self, cell: Column, column_name: Column) -> Column:
        """Count the matches in a table cell, returning 0 for null."""
        name_has_keyword = column_name.rlike(f"(?i:{self._any_keyword})")
        n_values = regexp_count(cell, lit(with_word_boundaries(self.value_pattern)))
        return when(name_has_keyword & cell.isNotNull(), n_values).otherwise(
            self.count_in_text(cell)
        )


# Matches a filer ID (CIK): up to ten digits within 50 characters after either keyword.
CIK_RULE = IdentifierRule(
    name="cik",
    value_pattern="[0-9]{1,10}",
    keywords=("cik", "central index key"),
    max_distance=50,
)
