"""PartEnum signatures for Jaccard similarity.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006. Similar sets have
similar sizes, and within a size band their Hamming distance is bounded. The element domain is
partitioned into groups, and each group into parts. A signature is the hash of a set's projection
onto a subset of one group's parts. The number of groups is chosen so that any two similar sets
agree on at least one subset and therefore share a signature.
"""

from bisect import bisect_left
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

from beatledger.llm.shingles import mix64

# Signatures store the hash in the low bits and the size band in the high bits.
HASH_BITS = 56
_MAX_SET_SIZE = 1 << 31


class PartEnum:
    """A signature scheme for sets of uniform 64-bit hashes at a given similarity `threshold`.

    Each group has `parts` parts. Each subset omits one part, so a group tolerates one differing
    element. A single-part group uses that part as its only subset and tolerates none. `surplus`
    multiplies the required number of groups, which lets a join skip a set's most frequent
    signatures.
    """

    def __init__(self, threshold: Fraction, parts: int, surplus: float):
        if not 0 < threshold <= 1 or parts < 1 or surplus < 1:
            raise ValueError("need 0 < threshold <= 1, parts >= 1 and surplus >= 1")
        self.shared, self.whole = threshold.as_integer_ratio()
        self.parts = parts
        self.subsets = np.array(list(combinations(range(parts), max(parts - 1, 1))))
        self.band_tops = [4]
        while self.band_tops[-1] < _MAX_SET_SIZE:
            self.band_tops.append(ceil(self.band_tops[-1] * max(1.5, 1 / threshold)))
        self.groups = [
            ceil(surplus * self.differences(max_size, band) / min(parts, 2)) + 2
            for band, max_size in enumerate(self.band_tops)
        ]

    def bands(self, size: int) -> range:
        """Return the size bands to index a set in. Pairs are compared in the smaller set's band."""
        min_match_size = -(-size * self.shared // self.whole)
        return range(
            bisect_left(self.band_tops, min_match_size),
            bisect_left(self.band_tops, size) + 1,
        )

    def differences(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance between a set and a matching set in `band`."""
        return (
            min(size, self.band_tops[band]) * (self.whole - self.shared) // self.shared
        )

    def unshared(self, size: int, band: int) -> int:
        """Return the maximum number of a set's signatures in `band` that a matching set can lack.

        The first difference in a group leaves one subset intact; changing it takes a second.
        """
        max_distance = self.differences(size, band)
        affected_groups = min(max_distance, self.groups[band])
        return affected_groups * self.subsets.shape[1] + max_distance - affected_groups

    def signatures(
        self, elements: np.ndarray, band: int, keep_empty: bool = True
    ) -> np.ndarray:
        """Compute a set's signatures in `band`, including empty projections if `keep_empty`."""
        num_groups = self.groups[band]
        part_sums = np.zeros(num_groups * self.parts, np.uint64)
        np.add.at(
            part_sums, (elements % np.uint64(len(part_sums))).view(np.int64), elements
        )
        subset_sums = (
            part_sums.reshape(num_groups, self.parts)[:, self.subsets]
            .sum(axis=2)
            .ravel()
        )
        hashes = mix64(subset_sums + np.arange(len(subset_sums), dtype=np.uint64))
        signatures = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64) | (
            band << HASH_BITS
        )
        return signatures if keep_empty else signatures[subset_sums != 0]
