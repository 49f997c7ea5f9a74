"""Compile a regular expression into a Boolean trigram query that every matching text satisfies.

Based on Cox, 'Regular Expression Matching with a Trigram Index'. Trigrams are lowercase ASCII, so
one index serves patterns regardless of case. A query may return false positives, but never false
negatives.
"""

import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _parser as syntax
from typing import Any

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
# Syntax that Python and Java interpret differently: \v, nested classes and Unicode case folding.
_INCOMPATIBLE_SYNTAX = re.compile(r"\\v|\[(?:\\.|[^\\\]])*\[|\(\?[a-z]*u")


@dataclass(frozen=True)
class Query:
    """An AND or OR over ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return every trigram referenced by the query."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)

    def evaluate(
        self, postings: Callable[[str], Any], all_of: Callable, any_of: Callable
    ) -> Any:
        """Combine the trigrams' ``postings``. ``all_of`` (AND) and ``any_of`` (OR) take lists."""
        values = [
            (
                postings(term)
                if isinstance(term, str)
                else term.evaluate(postings, all_of, any_of)
            )
            for term in self.terms
        ]
        return all_of(values) if self.needs_all else any_of(values)


MATCH_ALL = Query(True, frozenset())

# The exact set of strings a subpattern matches if that set is small, otherwise a trigram query.
_Summary = frozenset[str] | Query
_EMPTY = frozenset({""})


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if no trigram is required.

    Java-only syntax, such as ``\\p{L}`` or nested classes, also falls back to ``MATCH_ALL``.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable) -> _Summary:
    required, exact_strings = [], _EMPTY
    for summary in (_analyze_node(*node) for node in nodes):
        if isinstance(summary, Query):
            required += [exact_strings, summary]
            exact_strings = _EMPTY
        elif len(exact_strings) * len(summary) > _MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = summary
        else:
            exact_strings = frozenset(
                head + tail for head in exact_strings for tail in summary
            )
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(opcode: Any, argument: Any) -> _Summary:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if any(isinstance(branch, Query) for branch in branches):
                return _any_of(map(_as_query, branches))
            return frozenset().union(*branches)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if max_repeats == 1 and not isinstance(
                body_summary := _analyze_sequence(body), Query
            ):
                return body_summary if min_repeats else body_summary | _EMPTY
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_char_class(members: list) -> _Summary:
    code_points: list[int] = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.append(argument)
        elif opcode is syntax.RANGE and argument[1] < 128:
            code_points += range(argument[0], argument[1] + 1)
        else:
            return MATCH_ALL
    chars = frozenset(chr(code_point).lower() for code_point in code_points)
    return (
        chars
        if len(chars) <= _MAX_CHAR_CLASS_SIZE and max(code_points) < 128
        else MATCH_ALL
    )


def _as_query(summary: _Summary) -> Query:
    if isinstance(summary, Query):
        return summary
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in summary
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True, frozenset().union(*(q.terms if q.needs_all else {q} for q in queries))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    """OR the queries, dropping redundant clauses whose terms are a strict superset of another's."""
    clauses = {_all_of([query]) for query in queries}
    minimal = {
        q for q in clauses if not any(other.terms < q.terms for other in clauses)
    }
    return minimal.pop() if len(minimal) == 1 else Query(False, frozenset(minimal))
