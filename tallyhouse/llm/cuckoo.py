"""A vectorised cuckoo filter that operates on arrays of keys (Fan et al., CoNEXT 2014)."""

import numpy as np

from tallyhouse.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Approximate set of 64-bit hashes that supports deletion, with rare false positives.

    Each key is stored as a 16-bit fingerprint in one of two buckets. Overflow goes to a stash, so
    an overloaded filter slows down but never returns a false negative. Callers must insert only
    absent keys and delete only present ones, because the filter cannot check this itself.
    """

    def __init__(
        self, buckets: int, table: bytes | None = None, stash: bytes | None = None
    ):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        slots = np.frombuffer(table or bytes(2 * SLOTS_PER_BUCKET * buckets), "<u2")
        self._table = slots.reshape(buckets, SLOTS_PER_BUCKET).copy()
        self._stash = np.frombuffer(stash or b"", "<i8")

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialise the table and the stash in the format the constructor accepts."""
        return self._table.tobytes(), self._stash.astype("<i8").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask: true if a hash may be present, false if definitely absent."""
        buckets, fingerprints = self._locate(hashes)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        in_stash = np.isin(self._stash_codes(buckets, fingerprints), self._stash)
        return (slots == fingerprints[:, None]).any(axis=1) | in_stash

    def insert(self, hashes: np.ndarray) -> None:
        """Insert keys. If a bucket is full, evict a fingerprint to its alternate bucket."""
        buckets, fingerprints = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            target_buckets, key_indices = np.unique(buckets, return_index=True)
            is_free = self._table[target_buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            fingerprints[key_indices], self._table[target_buckets, slots] = (
                self._table[target_buckets, slots],
                fingerprints[key_indices],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
        self._stash = np.concatenate(
            [self._stash, self._stash_codes(buckets, fingerprints)]
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint per key, preserving other keys with the same fingerprint."""
        buckets, fingerprints = self._erase(*self._locate(hashes))
        buckets, fingerprints = self._erase(
            self._other(buckets, fingerprints), fingerprints
        )
        stash = self._stash.tolist()
        for code in self._stash_codes(buckets, fingerprints).tolist():
            stash.remove(code)
        self._stash = np.array(stash, np.int64)

    def _erase(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Clear fingerprints from the given buckets and return the entries that were not found."""
        while (matches := self._table[buckets] == fingerprints[:, None]).any():
            hits = np.flatnonzero(matches.any(axis=1))
            hits = hits[np.unique(buckets[hits], return_index=True)[1]]
            self._table[buckets[hits], matches[hits].argmax(axis=1)] = 0
            buckets = np.delete(buckets, hits)
            fingerprints = np.delete(fingerprints, hits)
        return buckets, fingerprints

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(hashes.view(np.uint64) >> 48, 1).astype(np.uint16)
        return hashes.view(np.int64) & (len(self._table) - 1), fingerprints

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64)
            & (len(self._table) - 1)
        )

    def _stash_codes(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            np.minimum(buckets, self._other(buckets, fingerprints)) << 16 | fingerprints
        )
