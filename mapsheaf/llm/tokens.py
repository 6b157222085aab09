"""Encode texts as token ids using a tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mapsheaf.kernels import ragged
from mapsheaf.llm.words import Words

MEMO_BYTES = 48 << 20

_ENCODE_BATCH_SIZE = 256
_PROBE_TEXT = " It's 12 o'clock,\tNew  York\r\n(in a\x0bnaïve\x0cview). "


class Encoder:
    """Encode texts without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is then
    encoded once and stored in an LRU cache of up to ``MEMO_BYTES``, which is many times faster than encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array(_PROBE_TEXT.encode().split(), pa.binary())
        self._ids = self._encoded(self._words)
        self._last_use = np.zeros(len(self._words), np.int32)
        self._clock = 0
        self.by_word = (
            self._ids.flatten()
            == self._encoded(pa.array([_PROBE_TEXT.encode()])).flatten()
        )

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each text as unsigned 32-bit integers."""
        if not self.by_word:
            return self._encoded(texts)
        words = Words(texts)
        dictionary_array = words.values.dictionary_encode()
        ids = self._recalled(dictionary_array.dictionary).take(dictionary_array.indices)
        # Growing the cache copies its arrays, so make the allocator release the memory of the old copies.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encoded(self, texts: pa.BinaryArray) -> pa.ListArray:
        sizes, ids = [], [np.empty(0, np.uint32)]
        for batch in batched(
            (text.decode(errors="replace") for text in texts.to_numpy(False)),
            _ENCODE_BATCH_SIZE,
        ):
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            sizes += map(len, batch_ids)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        return pa.ListArray.from_arrays(
            ragged.offsets(np.array(sizes, int)), np.concatenate(ids)
        )

    def _recalled(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        self._clock += 1
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encoded(distinct_words.take(misses))]
        )
        self._last_use = np.pad(self._last_use, (0, len(misses)))
        self._last_use[cache_indices] = self._clock
        ids = self._ids.take(cache_indices)
        while len(self._words) and self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            most_recent = np.sort(
                np.argsort(-self._last_use, kind="stable")[: len(self._words) * 3 // 4]
            )
            self._words, self._ids = self._words.take(most_recent), self._ids.take(
                most_recent
            )
            self._last_use = self._last_use[most_recent]
        return ids


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that all of the worker's tasks share its word cache."""
    return Encoder(definition)
