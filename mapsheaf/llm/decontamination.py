"""Detect benchmark passages that have leaked into training documents.

Documents and benchmark items go through the same winnowing: each window of words is fingerprinted by the minimum hash
of its k-grams. Equal windows have equal fingerprints, so joining on the fingerprint finds every shared window. Each
candidate match is then extended to its surrounding windows, which are compared word for word.

The corpus is scanned once and its text is not shuffled. A fixed-size bitmap filters out almost all fingerprints that
are not in the benchmark during the scan; a larger benchmark only lets more false positives through to the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from mapsheaf import runtime
from mapsheaf.llm import documents
from mapsheaf.llm.expressions import merged_spans, total
from mapsheaf.llm.words import FingerprintSpans, Words
from mapsheaf.operators.joins import skew_aware_join

BITS_PER_FINGERPRINT = 1024
MOST_BITMAP_BYTES = 16 << 20

# Keeps a-z, 0-9 and non-ASCII bytes, lowercases A-Z and replaces every other byte with a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_SEED_SCHEMA = "length int, fingerprint bigint, start bigint, words array<binary>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return doc_id, n_words, n_hit, the contaminated word ``spans`` and the sorted matching ``item_ids`` per document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item's windows are its sequences of ``window`` consecutive words; a shorter item
    is a single window, unless it has no words. A document word is contaminated if it is part of an occurrence of a
    window. Spans are zero-based word offsets with an exclusive end. Item IDs are deduplicated; an item with a null
    item_id still matches but isn't listed.
    """
    scanned_df, contaminated_df = _match_benchmark(docs, benchmark, window)
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    n_hit = total(transform(spans, lambda span: span["end"] - span["start"])).alias(
        "n_hit"
    )
    return skew_aware_join(scanned_df, contaminated_df, ["document"], "left").select(
        "document.doc_id", "n_words", n_hit, spans, item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents for which ``find_contamination`` finds no match, keeping all their columns."""
    return documents.without(docs, _match_benchmark(docs, benchmark, window)[1])


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: ``n_words`` for every document, and ``spans`` and ``item_ids`` for contaminated ones."""
    if window < 1:
        raise ValueError("A window has at least one word")
    seeds_df = _build_benchmark_seeds(benchmark, window)
    item_seeds_df, metrics = runtime.checkpoint_with(
        seeds_df, n=count("*"), lengths=collect_set("length")
    )
    scanned_df = runtime.checkpoint(
        _build_document_seeds(
            docs,
            sorted(metrics["lengths"]),
            _build_fingerprint_bitmap(item_seeds_df, metrics["n"]),
        )
    )

    join_keys = ["length", "fingerprint"]
    candidates_df = skew_aware_join(
        scanned_df.select("document", inline("seeds")),
        item_seeds_df.select(*join_keys).distinct(),
        join_keys,
    )
    matches_df = skew_aware_join(
        _extend_seeds(candidates_df),
        _extend_seeds(item_seeds_df).select(*join_keys, "window", "item_id").distinct(),
        [*join_keys, "window"],
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    contaminated_df = matches_df.groupBy("document").agg(
        collect_set(span).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned_df.drop("seeds"), contaminated_df.withColumn(
        "spans", merged_spans(col("spans"))
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Explode each seed into one row per ``window`` of words that its fingerprint was selected for."""
    exploded_df = seeds.withColumn(
        "shift", explode(sequence(lit(0), size("words") - col("length")))
    )
    words = F.slice(col("words"), col("shift") + 1, col("length")).cast("array<string>")
    return exploded_df.withColumns(
        {"window": array_join(words, " "), "start": col("start") + col("shift")}
    )


def _winnow(words: Words, length: int) -> FingerprintSpans:
    return words.winnowed(length, gram=max(length // 2, min(length, 4)))


def _build_seeds(words: Words, length: int, spans: FingerprintSpans) -> pa.Table:
    """Build a table of fingerprints, each with its text index (``owner``) and the words of the windows it covers."""
    columns = {
        "owner": spans.owner,
        "length": np.full(len(spans.owner), length, np.int32),
        "fingerprint": spans.fingerprint,
        "start": spans.start,
        "words": words.between(spans.owner, spans.start, spans.end),
    }
    return pa.table(columns)


def _group_seeds_by_text(seeds: list[pa.Table], n_texts: int) -> pa.ListArray:
    table = pa.concat_tables(seeds).sort_by("owner")
    offsets = np.searchsorted(table["owner"].to_numpy(), np.arange(n_texts + 1))
    fields = [column.combine_chunks() for column in table.columns[1:]]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, table.column_names[1:])
    )


def _build_benchmark_seeds(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        words, seeds = _words(chunk), []
        lengths = np.clip(words.sizes, 1, window)
        for length in np.unique(lengths).tolist():
            spans = _winnow(words, length)
            seeds.append(
                _build_seeds(words, length, spans.where(lengths[spans.owner] == length))
            )
        return {
            "item_id": chunk["item_id"],
            "seeds": _group_seeds_by_text(seeds, len(chunk)),
        }

    items_df = benchmark.select("item_id", documents.utf8_bytes())
    schema = f"item_id {items_df.dtypes[0][1]}, seeds array<struct<{_SEED_SCHEMA}>>"
    return documents.map_chunks(items_df, fingerprint_chunk, schema).select(
        "item_id", inline("seeds")
    )


def _build_document_seeds(
    docs: DataFrame, lengths: list[int], bitmap: np.ndarray
) -> DataFrame:
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        words = _words(chunk)
        seeds = []
        local_bitmap = broadcast_bitmap.value
        for length in lengths or [1]:
            spans = _winnow(words, length)
            block_idx, bit_idx = np.divmod(
                spans.fingerprint % (64 * len(local_bitmap)), 64
            )
            seeds.append(
                _build_seeds(
                    words,
                    length,
                    spans.where(local_bitmap[block_idx] >> bit_idx & 1 == 1),
                )
            )
        return {
            "document": chunk["document"],
            "n_words": words.sizes,
            "seeds": _group_seeds_by_text(seeds, len(chunk)),
        }

    schema = f"document {documents.DOCUMENT_KEY_TYPE}, n_words bigint, seeds array<struct<{_SEED_SCHEMA}>>"
    return documents.map_chunks(
        docs.select(documents.identity(), documents.utf8_bytes()),
        fingerprint_chunk,
        schema,
    )


def _build_fingerprint_bitmap(
    item_seeds_df: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a bitmap of 64-bit blocks with a bit set for each benchmark fingerprint, capped at ``MOST_BITMAP_BYTES``."""
    bitmap = np.zeros(
        min(n_fingerprints * BITS_PER_FINGERPRINT // 64 + 1, MOST_BITMAP_BYTES // 8),
        np.int64,
    )
    positions_df = item_seeds_df.select(
        pmod("fingerprint", 64 * len(bitmap)).alias("place")
    )
    blocks_df = positions_df.groupBy(expr("place div 64 AS line")).agg(
        expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    )
    blocks = blocks_df.toArrow()
    bitmap[blocks["line"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _words(chunk: pa.RecordBatch) -> Words:
    return Words(
        pa.array(
            [
                text.translate(_NORMALIZATION_TABLE)
                for text in chunk["text"].to_pylist()
            ],
            pa.binary(),
        )
    )
