"""Shortest-pack-first packing of a length histogram (Krell et al., 'Efficient Sequence Packing').

Running time depends on the sequence capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple


class Pattern(NamedTuple):
    """A layout of (length, repeats) runs shared by ``count`` sequences of ``used`` tokens each."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` of these sequences with a piece of ``length`` appended."""
        *prefix, (last_length, repeats) = self.runs
        runs = (
            (*prefix, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, count)


class Slot(NamedTuple):
    """Sequence and offset assignment for pieces of ``length`` ranked in [first_rank, end_rank)."""

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def pack_shortest_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces in descending length order into the shortest sequences with enough capacity.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` in total.
    """
    patterns: list[Pattern] = []
    for length, n_pending in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {capacity}"
            )
        while n_pending and patterns and patterns[0].used + length <= capacity:
            shortest = heappop(patterns)
            n_packed = min(n_pending, shortest.count)
            n_pending -= n_packed
            heappush(patterns, shortest.extended(length, n_packed))
            if n_packed < shortest.count:
                heappush(patterns, shortest._replace(count=shortest.count - n_packed))
        # No existing sequence fits this length, so fill each new one before opening the next.
        n_filled, remainder = divmod(n_pending, capacity // length)
        for repeats, count in ((capacity // length, n_filled), (remainder, 1)):
            if repeats and count:
                heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(patterns, reverse=True)


def assign_slots(patterns: list[Pattern]) -> Iterator[Slot]:
    """Yield slots that map each length's rank ranges to zero-based sequence ids and offsets."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield Slot(
                length, first_rank, next_rank[length], repeats, sequence_id, offset
            )
            offset += length * repeats
        sequence_id += pattern.count
