"""Generate join keys that match 64-bit fingerprints within a small Hamming distance.

See Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000.

The Golay code is perfect: every 23-bit word is within 3 bits of one of its 4,096 codewords. If two words differ in at
most 2 bits, the codeword of a word halfway between them is within 4 bits of both. The codewords within 4 bits of a
word (either one or six) can therefore be used as keys that tolerate two bit errors.

A fingerprint is split into three segments. For any distribution of errors, each segment has no errors (*exact*), one or
two errors (*fuzzy*), or more (*ignored*). A key combines the three segments according to one such layout.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
EXACT, FUZZY, IGNORED = range(3)


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within 4 bits of each word, as six columns padded with -1."""
    error_patterns = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(
        error_patterns >= 0, (words[:, None] ^ error_patterns) >> CHECK_BITS, -1
    )


def segment_layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Return the minimal set of segment layouts that covers every distribution of ``max_distance`` bit errors."""
    layouts = {
        tuple(
            EXACT if n_errors == 0 else FUZZY if n_errors <= 2 else IGNORED
            for n_errors in error_counts
        )
        for error_counts in product(range(max_distance + 1), repeat=len(SEGMENTS))
        if sum(error_counts) == max_distance
    }
    return sorted(
        layout
        for layout in layouts
        if not any(
            layout != other == tuple(map(max, layout, other)) for other in layouts
        )
    )


def keys(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all join keys for the signed fingerprints, and the index of each key's source fingerprint."""
    key_arrays, source_idx_arrays = [], []
    for layout_id, layout in enumerate(segment_layouts(max_distance)):
        key = np.zeros(len(fingerprints), np.int64)
        source_idx = np.arange(len(fingerprints))
        for mode, (bit_offset, width) in zip(layout, SEGMENTS, strict=True):
            segment = fingerprints >> bit_offset & (1 << width) - 1
            if mode == EXACT:
                key = key << width | segment[source_idx]
            elif mode == FUZZY:
                codeword_idx = nearby_codeword_indices(segment)[source_idx]
                row, column = np.nonzero(codeword_idx >= 0)
                key = key[row] << INDEX_BITS | codeword_idx[row, column]
                source_idx = source_idx[row]
        key_arrays.append(key | layout_id << 60)
        source_idx_arrays.append(source_idx)
    return np.concatenate(key_arrays), np.concatenate(source_idx_arrays)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, as a polynomial over GF(2), divided by the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    table = np.full((1 << CHECK_BITS, 6), -1)
    counts = [0] * (1 << CHECK_BITS)
    for pattern, syndrome in zip(
        error_patterns.tolist(),
        _compute_syndromes(error_patterns).tolist(),
        strict=True,
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table
