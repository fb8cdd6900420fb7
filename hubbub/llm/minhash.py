"""Shingling and b-bit MinHash sketches, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hubbub.llm.arrays import (
    distinct,
    extend_hashes,
    parent_indices,
    concat_ranges,
    start_offsets,
)
from hubbub.llm.words import WHITESPACE, split_words, hash_words

# Maximum probability that LSH banding or the similarity estimate misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-5


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words produces a single shingle. A text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts), WHITESPACE)
    word_hashes = hash_words(words.vocabulary)[words.ids]
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(start_offsets(words.counts), shingle_counts)
    word_counts = words.counts[parent_indices(shingle_counts)]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = extend_hashes(
            shingles,
            word_hashes.take(starts + offset, mode="clip") * (offset < word_counts),
        )
    return [
        distinct(text_shingles)
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1])
    ]


@dataclass(frozen=True)
class MinHash:
    """Builds and compares sketches to find sets with a Jaccard similarity of at least `percent`.

    A signature stores the lowest `bits` bits of each of the `permutations` min-hashes, packed into 64-bit words.
    """

    percent: int = 80
    permutations: int = 256
    bits: int = 2

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.bits <= 8
            and self.permutations > 0 == self.permutations % 64
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 8, and permutations a multiple of 64"
            )

    def _band_rows(self) -> int:
        """Return the maximum rows per LSH band that satisfies `FALSE_NEGATIVE_RATE` for a pair at the threshold."""
        threshold = self.percent / 100
        sizes = range(1, self.permutations + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - threshold**n) ** (self.permutations // n) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signature and LSH band keys as int64 rows. The values are arbitrary for an empty set."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        values = np.concatenate(padded_sets).astype(np.uint32)
        starts = start_offsets(np.array([len(shingles) for shingles in padded_sets]))
        factors, shifts = np.random.default_rng(0).integers(
            1 << 32, size=(2, self.permutations), dtype=np.uint32
        )
        min_hashes = [
            np.minimum.reduceat(values * factor + shift, starts)
            for factor, shift in zip(factors | 1, shifts)
        ]
        # Remix the min-hashes, because the low bits of a linear permutation depend only on the low bits of its input.
        min_hashes = extend_hashes(
            np.stack(min_hashes, axis=1).astype(np.uint64), np.uint64(0)
        )

        bit_planes = [
            np.packbits((min_hashes >> np.uint64(bit)).astype(np.uint8) & 1, axis=1)
            for bit in range(self.bits)
        ]
        band_rows = self._band_rows()
        band_keys = np.arange(self.permutations // band_rows, dtype=np.uint64)
        for row in range(band_rows):
            band_keys = extend_hashes(
                band_keys,
                min_hashes[:, row::band_rows][:, : self.permutations // band_rows],
            )
        return np.hstack(bit_planes).view(np.int64), band_keys.view(np.int64)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 0.5**self.bits
        return (n_matches / self.permutations - collision_prob) / (1 - collision_prob)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the signatures in `left` and `right`.

        Two min-hashes match if all their stored bits are equal. The estimate is corrected for random collisions.
        """
        plane_shape = self.bits, self.permutations // 64, -1
        left_planes, right_planes = (
            side.view(np.uint64).T.copy().reshape(plane_shape) for side in (left, right)
        )
        mismatch_bits = reduce(
            np.bitwise_or,
            (a[:, :, None] ^ b[:, None] for a, b in zip(left_planes, right_planes)),
        )
        n_mismatches = np.bitwise_count(mismatch_bits).sum(axis=0, dtype=np.int32)
        return self._corrected(self.permutations - n_mismatches)

    def lowest_estimate(self) -> float:
        """Return the estimate cutoff that misses a pair at the threshold with probability <= `FALSE_NEGATIVE_RATE`."""
        n = self.permutations
        match_prob = 0.5**self.bits + self.percent / 100 * (1 - 0.5**self.bits)
        binomial_pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            next(
                k
                for k, cdf in enumerate(accumulate(binomial_pmf))
                if cdf > FALSE_NEGATIVE_RATE
            )
        )
