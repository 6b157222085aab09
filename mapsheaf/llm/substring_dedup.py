"""Remove passages that already appear in an earlier document.

See Lee et al., "Deduplicating training data makes language models better", 2022, for the task, and Cormode and
Muthukrishnan, "An improved data stream summary: the count-min sketch and its applications", 2005.

Grouping every window would shuffle several times the size of the corpus, even though most windows are unique. A first
pass therefore counts windows in a count-min sketch, and only the likely duplicates are grouped exactly. The sketch
never underestimates, so there are no false negatives.

A window's counters are selected by its min-hash, which it shares with most adjacent windows, so a whole span of windows
is counted and looked up at once. The sketch width scales with the corpus. The sketch is a DataFrame that is merged in
tiles and joined, never collected or broadcast. The exact grouping also starts with whole spans, which resolves any
number of exact duplicates, and falls back to individual windows only where spans with the same min-hash differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from mapsheaf import runtime
from mapsheaf.kernels import ragged
from mapsheaf.llm import documents
from mapsheaf.llm.expressions import merged_spans, total
from mapsheaf.llm.words import Words, window_starts
from mapsheaf.operators.joins import skew_aware_join

# All of a window's counters are in one sketch line (a block of 64 counters), so a single join looks them all up.
DEPTH, LINE_WIDTH = 4, 16
LINES_PER_TILE = 1 << 14

_BATCHES_PER_SKETCH = 32
_SPAN = ["document", "start", "end"]
_HASH = ["high", "low"]
_HASHED_SPAN_SCHEMA = f"document {documents.DOCUMENT_KEY_TYPE}, start bigint, end bigint, high bigint, low bigint"
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, load_factor: float = 0.25
) -> DataFrame:
    """Return each document's doc_id, n_words, n_removed, ``removed`` word spans and remaining ``text``.

    Texts are split on ASCII whitespace. A word is removed, along with its trailing whitespace, if it is part of a
    sequence of ``window`` words that also appears in a document with a smaller doc_id. Windows are taken from the
    original input and compared by a 128-bit hash. Spans are zero-based, end-exclusive word ranges.

    Duplicates within a document, or between rows with the same doc_id, are kept. A document with a null doc_id is left
    unchanged and causes no removals from others. ``load_factor`` is the number of spans per counter in each row of the
    sketch; it only affects how many false positives reach the exact grouping.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts_df = docs.select(documents.identity(), documents.utf8_bytes())
    candidates_df = documents.checkpoint_and_cleanup(
        _find_candidate_spans(texts_df, window, load_factor)
    )
    spans_df = documents.checkpoint_and_cleanup(
        skew_aware_join(candidates_df, _aggregate_id_range(candidates_df, _HASH), _HASH)
    )
    originals_df = spans_df.where("document.doc_id = earliest").select("key", *_SPAN)
    unresolved_df = skew_aware_join(
        originals_df,
        _aggregate_id_range(originals_df, ["key"]).where("earliest < latest"),
        ["key"],
    )
    windows_df = _explode_windows(
        documents.checkpoint_and_cleanup(
            _extract_passages(texts_df, _group_spans_by_document(unresolved_df))
        ),
        window,
    ).hint("merge")
    windows_df = skew_aware_join(
        windows_df,
        _aggregate_id_range(windows_df, _HASH).where("earliest < latest"),
        _HASH,
    )
    duplicate_spans_df, duplicate_windows_df = (
        df.where("document.doc_id > earliest").select(*_SPAN)
        for df in (spans_df, windows_df)
    )
    removed_df = documents.checkpoint_and_cleanup(
        _group_spans_by_document(duplicate_spans_df.union(duplicate_windows_df))
    )

    spans_type = "array<struct<start: bigint, end: bigint>>"
    annotated_df = skew_aware_join(
        texts_df, removed_df, ["document"], "left"
    ).withColumn("spans", coalesce("spans", array()))
    deduplicated_df = documents.map_chunks(
        annotated_df,
        _remove_chunk_spans,
        f"doc_id bigint, n_words bigint, removed {spans_type}, text binary",
    )
    n_removed = total(transform("removed", lambda span: span["end"] - span["start"]))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        "removed",
        col("text").cast("string"),
    )


def _find_candidate_spans(
    texts_df: DataFrame, window: int, load_factor: float
) -> DataFrame:
    """Return the spans of windows that the sketch estimates to occur more than once, with their min-hash as ``key``."""

    def extract_spans(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"])
        spans = words.winnowed(window, gram=max(window * 2 // 5, 1))
        return {
            **_hash_spans(chunk, words, spans.owner, spans.start, spans.end),
            "key": spans.fingerprint,
        }

    schema = f"{_HASHED_SPAN_SCHEMA}, key bigint"
    spans_df, metrics = runtime.checkpoint_with(
        documents.map_chunks(texts_df, extract_spans, schema), n=count("*")
    )
    line = pmod(xxhash64("key"), int(metrics["n"] / load_factor / LINE_WIDTH) + 1)
    counters = [
        pmod(F.hash("key", lit(row)), LINE_WIDTH) + row * LINE_WIDTH
        for row in range(DEPTH)
    ]
    sketch_df = _build_merged_sketch(
        spans_df.select(*(line * 64 + counter for counter in counters))
    )

    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), counter)
        for counter in counters
    )
    probes_df = spans_df.withColumns(
        {"line": line, "own": reduce(Column.bitwiseOR, bit_masks)}
    )
    # The estimate is the minimum of a window's counters, so it exceeds 1 only if all of them do.
    return (
        skew_aware_join(probes_df, sketch_df, ["line"])
        .where("own & above_one = own")
        .select(*spans_df.columns)
    )


def _build_merged_sketch(counters_df: DataFrame) -> DataFrame:
    """Count the counter ids in all columns. Per ``line``, return ``above_one``, a bitmask of the counters above 1."""
    tile_size = LINES_PER_TILE * 64

    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_SKETCH):
            counter_ids = np.concatenate(
                [column.to_numpy() for batch in batch_group for column in batch.columns]
            )
            unique_ids, counts = np.unique(counter_ids, return_counts=True)
            tiles, sizes = np.unique(unique_ids // tile_size, return_counts=True)
            sparse_counts = {
                "counters": (unique_ids % tile_size).astype(np.int32),
                "counts": np.minimum(counts, 2).astype(np.int8),
            }
            list_columns = {
                name: pa.ListArray.from_arrays(ragged.offsets(sizes), values)
                for name, values in sparse_counts.items()
            }
            yield pa.record_batch({"tile": tiles, **list_columns})

    def merge_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile_counts = np.zeros(tile_size, np.int64)
        for batch in batches:
            np.add.at(
                tile_counts,
                batch["counters"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy().astype(np.int64),
            )
        above_one = np.packbits(tile_counts > 1, bitorder="little").view(np.int64)
        lines = np.flatnonzero(above_one)
        yield pa.record_batch(
            {
                "line": key[0].as_py() * LINES_PER_TILE + lines,
                "above_one": above_one[lines],
            }
        )

    partial_sketches_df = counters_df.mapInArrow(
        build_partial_sketches,
        "tile bigint, counters array<int>, counts array<tinyint>",
    )
    return partial_sketches_df.groupBy("tile").applyInArrow(
        merge_tile, "line bigint, above_one bigint"
    )


def _aggregate_id_range(spans: DataFrame, keys: list[str]) -> DataFrame:
    doc_id = col("document.doc_id")
    return spans.groupBy(*keys).agg(
        F.min(doc_id).alias("earliest"), F.max(doc_id).alias("latest")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    grouped_df = spans.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return grouped_df.withColumn("spans", merged_spans(col("spans")))


def _extract_passages(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the words of each candidate span, joined by single spaces."""

    def extract(chunk: pa.RecordBatch) -> dict:
        row_indices = ragged.owners(pc.list_value_length(chunk["spans"]).to_numpy())
        start, end = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
        passages = pc.binary_join(
            Words(chunk["text"]).between(row_indices, start, end), b" "
        )
        return {
            "document": chunk["document"].take(row_indices),
            "start": start,
            "text": passages,
        }

    schema = f"document {documents.DOCUMENT_KEY_TYPE}, start bigint, text binary"
    return documents.map_chunks(
        skew_aware_join(texts_df, candidates_df, ["document"]), extract, schema
    )


def _explode_windows(passages_df: DataFrame, window: int) -> DataFrame:
    """Explode passages into one hashed span per window, with positions relative to the document."""

    def explode(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"])
        first_word_indices = window_starts(words.sizes, window)
        row_indices = words.owners[first_word_indices]
        start = first_word_indices - words.offsets[row_indices]
        passage_offset = chunk["start"].to_numpy()[row_indices]
        relative_spans = _hash_spans(chunk, words, row_indices, start, start + window)
        return relative_spans | {
            "start": start + passage_offset,
            "end": start + passage_offset + window,
        }

    return documents.map_chunks(passages_df, explode, _HASHED_SPAN_SCHEMA)


def _hash_spans(
    chunk: pa.RecordBatch,
    words: Words,
    row_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> dict:
    """Return the given spans of a chunk's texts with the two 64-bit halves of the hash of their words."""
    joined_text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words.values)], words.values), b" "
    )[0].as_py()
    byte_offsets = ragged.offsets(pc.binary_length(words.values).to_numpy() + 1)
    word_offsets = words.offsets[row_indices]
    slices = map(
        slice,
        byte_offsets[word_offsets + start].tolist(),
        (byte_offsets[word_offsets + end] - 1).tolist(),
    )
    hashes = np.frombuffer(
        b"".join(map(xxh3_128_digest, map(joined_text.__getitem__, slices))), np.int64
    )
    document_keys = chunk["document"].take(row_indices)
    return {
        "document": document_keys,
        "start": start,
        "end": end,
        "high": hashes[0::2],
        "low": hashes[1::2],
    }


def _remove_chunk_spans(chunk: pa.RecordBatch) -> dict:
    remaining_texts = map(
        _remove_spans, chunk["text"].to_pylist(), chunk["spans"].to_pylist()
    )
    return {
        "doc_id": chunk["document"].field("doc_id"),
        "n_words": Words(chunk["text"]).sizes,
        "removed": chunk["spans"],
        "text": pa.array(remaining_texts, pa.binary()),
    }


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    if not spans:
        return text
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    boundaries = [
        0,
        *chain.from_iterable((span["start"], span["end"]) for span in spans),
        len(words),
    ]
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return leading_whitespace + b"".join(
        chain.from_iterable(words[start:end] for start, end in batched(boundaries, 2))
    )
