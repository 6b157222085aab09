"""Tokenize batches of texts into flat word arrays, and compute n-gram hashes and window fingerprints."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from mapsheaf.kernels import ragged

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FingerprintSpans(NamedTuple):
    """Runs of consecutive windows sharing a fingerprint, as word ranges [start, end) in the text at index ``owner``."""

    fingerprint: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> FingerprintSpans:
        return FingerprintSpans(*(column[mask] for column in self))


class Words:
    """The words of a batch of binary texts, split on ASCII whitespace and flattened in text order."""

    def __init__(self, texts: pa.BinaryArray):
        token_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        tokens = token_lists.flatten().view(pa.binary())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens.filter(non_empty)
        self.owners = ragged.owners(pc.list_value_length(token_lists).to_numpy())[
            non_empty
        ]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.offsets = ragged.offsets(self.sizes)

    @cached_property
    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """The dictionary encoding: hashes of the distinct words, and each word's index into them."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
            encoded.indices.to_numpy(),
        )

    def winnowed(self, window: int, gram: int) -> FingerprintSpans:
        """Fingerprint each sliding window of ``window`` words with the minimum hash of its n-grams of ``gram`` words.

        Identical windows get the same fingerprint regardless of position, as do most adjacent windows. See
        Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
        """
        vocab_hashes, word_ids = self.encoded
        starts = window_starts(self.sizes, window)
        min_hashes = _sliding_minimum(
            ngram_hashes(vocab_hashes[word_ids], gram), window - gram + 1
        )[starts]
        run_starts = np.flatnonzero(
            ragged.run_start_mask(min_hashes, self.owners[starts])
        )
        text_indices = self.owners[starts[run_starts]]
        start = starts[run_starts] - self.offsets[text_indices]
        return FingerprintSpans(
            min_hashes[run_starts],
            text_indices,
            start,
            start + np.diff(run_starts, append=len(starts)) + window - 1,
        )

    def between(
        self, text_indices: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.ListArray:
        """Return the list of words in the range [start, end) for each text in ``text_indices``."""
        selected = self.values.take(
            ragged.concat_ranges(self.offsets[text_indices] + start, end - start)
        )
        return pa.ListArray.from_arrays(ragged.offsets(end - start), selected)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash of the n-gram starting at each position, ignoring text boundaries."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for shift in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + count]
    return hashes.view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a fast, stable ``argsort`` of signed 64-bit hashes.

    ``np.sort`` is much faster than ``argsort``, so each hash's index is packed into its low bits before sorting. Only
    the few hashes with identical high bits can remain out of order, and a stable sort is fast on nearly sorted input.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def window_starts(sizes: np.ndarray, n: int) -> np.ndarray:
    """Return the start positions of all windows of ``n`` words that fit within a single text."""
    return ragged.concat_ranges(
        ragged.offsets(sizes)[:-1], np.maximum(sizes - n + 1, 0)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
