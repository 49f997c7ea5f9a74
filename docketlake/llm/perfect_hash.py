"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger)."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest as seeded_hash


class PerfectHashTable:
    """A static map of n byte-string keys in exactly n slots, with a single probe per lookup.

    Keys are hashed into n buckets. Each bucket stores a seed that maps all its keys to free slots.
    A single-key bucket stores the bitwise complement of its slot index instead.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        self.size = size = max(len(entries), 1)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in entries:
            buckets[seeded_hash(key) % size].append(key)

        self.seeds = [0] * size
        self.keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            if len(bucket) == 1:
                slot = next(free_slots)
                self.seeds[bucket_index], self.keys[slot] = ~slot, bucket[0]
            elif bucket:
                self.seeds[bucket_index] = self._place(bucket)
        self.values = [entries.get(key) for key in self.keys]

    def _place(self, bucket: list[bytes]) -> int:
        for seed in count(1):
            slots = {seeded_hash(key, seed) % self.size: key for key in bucket}
            if len(slots) == len(bucket) and all(
                self.keys[slot] is None for slot in slots
            ):
                for slot, key in slots.items():
                    self.keys[slot] = key
                return seed

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or None if it is not in the table."""
        seed = self.seeds[seeded_hash(key) % self.size]
        slot = ~seed if seed < 0 else seeded_hash(key, seed) % self.size
        return self.values[slot] if self.keys[slot] == key else None
