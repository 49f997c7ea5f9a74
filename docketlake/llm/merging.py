"""Byte-pair merging with a heap over a linked list, in O(n log n) for a word of n symbols."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the rank of each mergeable pair, and the merged symbol for each rank."""

    ranks: Mapping[tuple[int, int], int]
    products: Sequence[int]

    def merge(self, symbols: list[int | None]) -> int:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no mergeable pair remains.

        Modifies ``symbols`` in place, setting removed symbols to None, and returns the merge count.
        """
        get_rank = self.ranks.get
        merged_symbols = self.products
        heap = [
            rank << _POSITION_BITS | position
            for position, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # A single trailing None acts as the sentinel for both ends of the list.
        symbols.append(None)
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols) - 1))
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry >> _POSITION_BITS, entry & _POSITION_MASK
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = merged_symbols[rank]
            symbols[right] = None
            n_merges += 1
            predecessor = prev_index[left]
            successor = next_index[right]
            next_index[left], prev_index[successor] = successor, left
            if (rank := get_rank((symbols[predecessor], merged))) is not None:
                heappush(heap, rank << _POSITION_BITS | predecessor)
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, rank << _POSITION_BITS | left)
        symbols.pop()
        return n_merges


def byte_alphabet() -> str:
    """Return the printable character that represents each byte in a byte-level vocabulary file."""
    replacement_chars = map(chr, range(256, 512))
    return "".join(
        (
            character
            if character.isprintable() and character != " "
            else next(replacement_chars)
        )
        for character in map(chr, range(256))
    )
