"""Helpers for ragged arrays, stored as a flat NumPy array plus the length of each sublist."""

from collections.abc import Iterator

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sublist that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each pair of `starts` and `counts`."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 31-bit integers."""
    packed = distinct(left.astype(np.int64) << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the same pairs as `distinct_pairs`, along with their counts."""
    sorted_pairs = np.sort(left.astype(np.int64) << 32 | right)
    run_starts = np.flatnonzero(np.diff(sorted_pairs, prepend=-1))
    packed = sorted_pairs[run_starts]
    return (
        packed >> 32,
        packed & 0xFFFFFFFF,
        np.diff(run_starts, append=len(sorted_pairs)),
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one value to each hashed sequence."""
    mixed = hashes * _HASH_MULTIPLIER + values
    mixed += np.uint64(1)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed
