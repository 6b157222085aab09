"""Indexing helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

MATCHES_AT_ONCE = 1 << 17


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``sizes[i]`` values from ``starts[i]`` in increments of ``step``."""
    range_offsets = offsets(sizes)
    return (
        np.repeat(starts - range_offsets[:-1] * step, sizes)
        + np.arange(range_offsets[-1]) * step
    )


def min_max_per_list(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each list, or NaN for an empty list."""
    mins, maxs = np.full((2, len(sizes)), np.nan)
    non_empty = sizes > 0
    starts = offsets(sizes)[:-1][non_empty]
    mins[non_empty] = np.fmin.reduceat(values, starts)
    maxs[non_empty] = np.fmax.reduceat(values, starts)
    return mins, maxs


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_run_start


def to_complex(real: np.ndarray, imag: np.ndarray) -> np.ndarray:
    """Combine two arrays into one complex array, which NumPy sorts by ``real`` and then ``imag``."""
    result = np.empty(len(real), complex)
    result.real, result.imag = real, imag
    return result


def bounded_slices(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Return (start, stop) indices that batch consecutive lists into about ``MATCHES_AT_ONCE`` elements each."""
    return list(
        pairwise(
            [
                *np.flatnonzero(run_start_mask(offsets(sizes)[:-1] // MATCHES_AT_ONCE)),
                len(sizes),
            ]
        )
    )


def interval_join(
    interval_groups: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    value_groups: np.ndarray,
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (interval, value) index arrays matching each value to the intervals in its group that contain it.

    Bounds are inclusive. Matches are yielded in batches of bounded size, regardless of the total match count.
    """
    keys = to_complex(value_groups, values)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    match_starts = np.searchsorted(keys, to_complex(interval_groups, low), "left")
    counts = np.maximum(
        np.searchsorted(keys, to_complex(interval_groups, high), "right")
        - match_starts,
        0,
    )
    for start, stop in bounded_slices(counts):
        yield start + owners(counts[start:stop]), order[
            concat_ranges(match_starts[start:stop], counts[start:stop])
        ]
