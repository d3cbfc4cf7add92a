"""MinHash signatures, LSH banding, and candidate verification within a tile of shingle sets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import flatten_lists, mix64, counts_to_offsets, concat_ranges


@dataclass(frozen=True)
class MinHasher:
    """MinHash LSH with `bands` * `rows` hashes, for pairs of Jaccard similarity >= `threshold`."""

    threshold: Fraction
    rows: int
    bands: int
    min_agreement: int

    @classmethod
    def tuned(cls, threshold: float, miss_rate: float) -> "MinHasher":
        """Choose LSH parameters for a similarity threshold and false negative rate.

        Banding and verification each miss a pair at the threshold with probability `miss_rate`.
        """
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
        similarity = min(threshold, 0.95)
        # Size bands so that a pair at the threshold collides in each with probability about 1/3.
        rows = max(round(math.log(0.36, similarity)), 1)
        bands = math.ceil(math.log(miss_rate, 1 - similarity**rows))
        n = rows * bands
        pmf = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n)
        )
        min_agreement = sum(tail <= miss_rate for tail in accumulate(pmf))
        return cls(
            Fraction(threshold).limit_denominator(10**6), rows, bands, min_agreement
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature with multiply-add-shift hashing. Empty sets get zeros."""
        n_hashes = self.rows * self.bands
        factors, addends = mix64(
            np.arange(1, 2 * n_hashes + 1, dtype=np.uint64)
        ).reshape(2, n_hashes)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        keys = shingles >> 32
        hashed = np.empty_like(keys)
        min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
        for factor, addend, row in zip(factors, addends, min_hashes, strict=True):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(non_empty), n_hashes), np.uint32)
        signatures[non_empty] = min_hashes.T >> 32
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket per signature and band, hashed from the band's index and values."""
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = mix64(buckets ^ signatures[:, row :: self.rows])
        return buckets

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return verified edges between the `group` values of a tile's left and right rows.

        A pair must share a band, match on at least `min_agreement` hashes and meet the threshold
        on the full `shingles` sets. Pairs that are already connected are skipped, so the result is
        a forest and a cluster of near-duplicates costs about one comparison per member.
        """
        shingles, offsets = flatten_lists(tile["shingles"])
        signatures = flatten_lists(tile["signature"])[0].reshape(
            len(tile), self.bands, self.rows
        )
        sets = _TileSets(shingles, offsets, self.threshold)
        groups = tile["group"].to_numpy().copy()
        is_left = tile["is_left"].to_numpy()
        right_indices = np.flatnonzero(~is_left)
        edges = []
        for left in np.flatnonzero(is_left):
            candidates = right_indices[groups[right_indices] != groups[left]]
            matches = signatures[candidates] == signatures[left]
            candidates = candidates[
                matches.all(2).any(1) & (matches.sum((1, 2)) >= self.min_agreement)
            ]
            if len(candidates):
                matched_groups = np.unique(groups[sets.similar_to(left, candidates)])
                edges += [(groups[left], group) for group in matched_groups]
                groups[np.isin(groups, matched_groups)] = groups[left]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    def link_block(self, block: pa.Table) -> pa.Table:
        """Like `link_tile`, but compare all rows with each other regardless of side."""
        rows = block.sort_by([("is_left", "descending")]).drop_columns("is_left")
        sides = [
            rows.append_column("is_left", pa.repeat(is_left, len(rows)))
            for is_left in (True, False)
        ]
        return self.link_tile(pa.concat_tables(sides))


class _TileSets:
    """Exact Jaccard similarity among the sets of one tile."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        distinct, self._members = np.unique(shingles, return_inverse=True)
        self._held_by = np.full(len(distinct), -1, np.int32)
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._threshold = threshold

    def similar_to(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self._held_by[
            self._members[self._offsets[query] : self._offsets[query + 1]]
        ] = query
        sizes = self._sizes[candidates]
        in_query = (
            self._held_by[
                self._members[concat_ranges(self._offsets[candidates], sizes)]
            ]
            == query
        )
        intersection = np.add.reduceat(
            in_query, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = sizes + self._sizes[query] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]
