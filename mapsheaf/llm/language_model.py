"""Score documents with a stupid-backoff n-gram model represented only as a count table.

See Brants, Popat, Xu, Och and Dean, "Large language models in machine translation", 2007.

Documents are processed in blocks of a few megabytes. Each block is exploded into its distinct n-grams, which are
shuffled once, partitioned by hash range. Each partition builds its slice of the count table and joins its n-grams to it
locally. The counts are then regrouped by block and aggregated into per-document scores.
An n-gram produces one row per block regardless of its frequency, so there are no hot keys, and nothing is broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    try_divide,
)

from mapsheaf import runtime
from mapsheaf.kernels import ragged
from mapsheaf.llm import documents
from mapsheaf.llm.words import Words, argsort_hashes, ngram_hashes, window_starts

BLOCK_BYTES = 8 << 20
# Minimum and maximum number of n-gram occurrences per partition of the count table.
NGRAMS_PER_TASK = (250_000, 1_000_000)

_BLOCK_SCHEMA = "n_words bigint, doc_ids array<bigint>, sizes binary, vocabulary binary, numbers binary"
_RUNS_SCHEMA = "block int, slot int, counts array<bigint>"
_COUNT_LIST_SCHEMA = "block int, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double"
# Sentinel ``place`` for an n-gram that contributes to the counts but is not looked up by any block.
_NOT_FOUND = -1
# With any lower limit, Spark rechecks the Arrow batch size after every row, doubling the cost of sending narrow rows.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
# Lift the limit only if no task holds more text than this, since all its blocks would then arrive in a single batch.
_MAX_UNCHECKED_BATCH_BYTES = 256 << 20


def score(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_unknown, log10_score and perplexity for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's score is the count of the longest known n-gram
    ending in it (up to ``order`` words, within the document), divided by the count of that n-gram's context and
    multiplied by ``backoff`` for each longer unknown n-gram. An unknown word backs off once more, to 1 / total words.

    Counts come from all texts in ``corpus``. If it is omitted, scoring is leave-one-out: each row is scored against all
    *other* rows of ``docs``, including any duplicates of it. A text with no words scores 0 and has a null perplexity.
    N-grams are identified by a 64-bit hash.

    The count table is built and joined in ``passes`` sequential passes, each covering a slice of the hash space. More
    passes reduce peak disk usage for shuffle files without changing the scores.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be at least 1, and backoff above 0 and at most 1"
        )
    spark = docs.sparkSession
    leave_one_out = corpus is None
    blocks, doc_stats = _build_blocks(docs, block_bytes)
    corpus_blocks, corpus_stats = (
        (blocks, doc_stats)
        if leave_one_out
        else _build_blocks(corpus.withColumn("doc_id", lit(0)), block_bytes)
    )
    n_tasks = runtime.compute_task_count(
        spark,
        max(doc_stats["words"], corpus_stats["words"]) * order / passes,
        *NGRAMS_PER_TASK,
    )
    n_ranges = n_tasks * passes
    n_merge_tasks = runtime.compute_task_count(spark, doc_stats["blocks"], 1, 2)
    n_block_tasks = runtime.compute_task_count(spark, doc_stats["blocks"], 1, 4)

    def compute_external_counts(pass_index: int) -> DataFrame:
        ngrams, corpus_ngrams = (
            _explode_ngrams(df, order, pass_index, passes, n_ranges)
            for df in (blocks, corpus_blocks)
        )
        if not leave_one_out:
            # Document n-grams only look up counts; corpus n-grams only contribute to them.
            ngrams = ngrams.withColumn("n", lit(0)).union(
                corpus_ngrams.withColumn("place", lit(_NOT_FOUND))
            )
        runs_df = _repartition_by_hash_range(ngrams, n_ranges, n_tasks).mapInArrow(
            _join_ngram_counts, _RUNS_SCHEMA
        )
        counts_df = _group_by_block(runs_df, n_merge_tasks).applyInArrow(
            lambda runs: _merge_block_counts(runs, order), _COUNT_LIST_SCHEMA
        )
        return documents.checkpoint_and_cleanup(
            counts_df.withColumn("share", lit(pass_index))
        )

    def score_group(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        external_counts = {
            row["share"]: _decompress_array(row["counts"], np.int64)
            for row in block_counts.to_pylist()
        }
        return _score_block(
            _Block(block.to_pylist()[0]),
            external_counts,
            corpus_stats["words"],
            leave_one_out,
            order,
            backoff,
            passes,
        )

    are_tasks_small = (
        max(doc_stats["per_task"], corpus_stats["per_task"]) * block_bytes
        <= _MAX_UNCHECKED_BATCH_BYTES
    )
    with runtime.defaults(
        spark, _UNLIMITED_BATCH_BYTES_CONF if are_tasks_small else {}
    ):
        counts_df = reduce(DataFrame.union, map(compute_external_counts, range(passes)))
    scores = (
        _group_by_block(blocks, n_block_tasks)
        .cogroup(_group_by_block(counts_df, n_block_tasks))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, try_divide(-col("log10_score"), "n_words"))
    )


class _Block:
    """A deserialized block, holding its word hashes and the word count of each document."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = row["doc_ids"]
        self.sizes = _decompress_array(row["sizes"], np.int64)
        self.words = _decompress_array(row["vocabulary"], np.uint64)[
            _decompress_array(row["numbers"], np.int32)
        ]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each n-gram."""
        starts = window_starts(self.sizes, n)
        return starts, ngram_hashes(self.words, n)[starts]


def _build_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Encode documents into checkpointed, numbered blocks.

    Also returns statistics: total ``words``, total ``blocks``, and the maximum number of blocks ``per_task``.
    """

    def encode(chunk: pa.RecordBatch) -> dict:
        words = Words(pc.ascii_lower(chunk["text"].view(pa.string())))
        vocabulary, word_ids = words.encoded
        return {
            "n_words": [len(word_ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
            "sizes": [_compress_array(words.sizes)],
            "vocabulary": [_compress_array(vocabulary)],
            "numbers": [_compress_array(word_ids)],
        }

    encoded = documents.map_chunks(
        docs.select(documents.doc_id(), documents.utf8_bytes()),
        encode,
        _BLOCK_SCHEMA,
        block_bytes,
    )
    indexed = encoded.withColumns(
        {
            "task": spark_partition_id(),
            "rank": monotonically_increasing_id() % (1 << 33),
        }
    )
    aggregates = {
        "blocks": count("*"),
        "words": F.sum("n_words"),
        "tasks": F.max("task") + 1,
    }
    checkpointed, stats = runtime.checkpoint_with(
        indexed, per_task=F.max("rank") + 1, **aggregates
    )
    stats = {name: value or 0 for name, value in stats.items()}
    return (
        checkpointed.withColumn(
            "block", (col("rank") * stats["tasks"] + col("task")).cast("int")
        ),
        stats,
    )


def _group_by_block(df: DataFrame, n_tasks: int) -> GroupedData:
    return df.repartition(n_tasks, "block").groupBy("block")


def _explode_ngrams(
    blocks: DataFrame, order: int, pass_index: int, passes: int, n_ranges: int
) -> DataFrame:
    """Return each block's distinct n-grams for one pass, with their occurrence count ``n`` within the block.

    An n-gram's slot is its rank by hash, with the n-gram orders interleaved. A block's n-grams of the same order and
    hash range form a run, whose ``place`` packs the block number (high 32 bits) and the run's first slot (low 32 bits).
    Rows that are shuffled together therefore differ mostly in the low bytes of their hashes, and compress well.
    """
    min_hash = _hash_lower_bound(pass_index, passes)
    max_hash = _hash_lower_bound(pass_index + 1, passes) - 1

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block(batch[i : i + 1].to_pylist()[0])
            for batch in batches
            for i in range(len(batch))
        ):
            for n in range(1, order + 1):
                _, hashes = block.ngrams(n)
                distinct, counts = np.unique(
                    hashes[(min_hash <= hashes) & (hashes <= max_hash)],
                    return_counts=True,
                )
                is_first = ragged.run_start_mask(_hash_range_index(distinct, n_ranges))
                places = (
                    (block.number << 32)
                    + np.flatnonzero(is_first).repeat(_run_lengths(is_first)) * order
                    + n
                    - 1
                )
                yield pa.record_batch(
                    {"ngram": distinct, "place": places, "n": counts.astype(np.int32)}
                )

    return blocks.mapInArrow(explode, "ngram bigint, place bigint, n int")


def _hash_lower_bound(pass_index: int, passes: int) -> int:
    """Return the lowest hash in a pass, with the signed 64-bit hash space split into ``passes`` equal ranges."""
    return (pass_index << 64) // passes - (1 << 63)


def _hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal ranges. Negative hashes get negative indices."""
    return ((hashes >> 32) * n_ranges) >> 32


def _repartition_by_hash_range(
    ngrams: DataFrame, n_ranges: int, n_tasks: int
) -> DataFrame:
    """Assign one hash range of a pass to each task. Hash partitioning on the range index would give some several."""
    range_index = shiftright(shiftright("ngram", 32) * n_ranges, 32)
    return ngrams.repartitionById(n_tasks, pmod(range_index, lit(n_tasks)).cast("int"))


def _join_ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a partition's n-grams to its slice of the count table, subtracting each block's own counts."""
    if columns := _sort_partition(batches):
        counts, n_rows = _build_count_table(columns.pop("ngram"), columns["n"])
        yield _group_counts_by_run(
            columns.pop("place"), counts.repeat(n_rows) - columns.pop("n")
        )


def _sort_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Return a partition's columns sorted by ``ngram``, or an empty dict for an empty partition."""
    chunks = defaultdict(list)
    for batch in batches:
        for name in batch.column_names:
            chunks[name].append(batch[name].to_numpy())
    if not chunks:
        return {}
    # Release each column as soon as it is copied, to avoid holding multiple copies of the partition in memory.
    columns = {name: np.concatenate(chunks.pop(name)) for name in list(chunks)}
    sort_indices = argsort_hashes(columns["ngram"])
    return {name: columns.pop(name)[sort_indices] for name in list(columns)}


def _build_count_table(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct n-gram's total count across blocks and its row count. Input must be sorted by hash."""
    is_first = ragged.run_start_mask(hashes)
    return np.add.reduceat(
        counts, np.flatnonzero(is_first), dtype=np.int64
    ), _run_lengths(is_first)


def _group_counts_by_run(places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Return one row per looked-up run that has a nonzero count, keeping its ``counts`` in hash order."""
    sort_indices = np.argsort(places, kind="stable")
    places = places[sort_indices]
    counts = counts[sort_indices]
    run_starts = np.flatnonzero(ragged.run_start_mask(places))
    runs = {
        "block": (places[run_starts] >> 32).astype(np.int32),
        "slot": places[run_starts].astype(np.int32),
        "counts": pa.ListArray.from_arrays(np.append(run_starts, len(counts)), counts),
    }
    keep_mask = (places[run_starts] != _NOT_FOUND) & (
        np.maximum.reduceat(counts, run_starts) > 0
    )
    return pa.record_batch(runs).filter(keep_mask)


def _merge_block_counts(runs: pa.Table, order: int) -> pa.Table:
    """Merge a block's runs into a single compressed array of counts, indexed by slot."""
    slots = ragged.concat_ranges(
        runs["slot"].to_numpy(), pc.list_value_length(runs["counts"]).to_numpy(), order
    )
    counts = np.zeros(slots.max() + 1, np.int64)
    counts[slots] = pc.list_flatten(runs["counts"]).to_numpy()
    return pa.table({"block": runs["block"][:1], "counts": [_compress_array(counts)]})


def _score_block(
    block: _Block,
    external_counts: dict[int, np.ndarray],
    n_words: int,
    leave_one_out: bool,
    order: int,
    backoff: float,
    passes: int,
) -> pa.Table:
    """Score a block's documents, computing backoff from unigrams up: a known n-gram replaces the lower-order score."""
    doc_indices = ragged.owners(block.sizes)
    context_counts = np.maximum(n_words - leave_one_out * block.sizes, 1)[doc_indices]
    scores = 1 / context_counts
    for n in range(1, order + 1):
        starts, hashes = block.ngrams(n)
        sort_indices = argsort_hashes(hashes)
        hashes = hashes[sort_indices]
        is_first = ragged.run_start_mask(hashes)
        distinct = hashes[is_first]
        local_counts = _run_lengths(is_first)
        total_counts = local_counts * leave_one_out
        for pass_index, slot_counts in external_counts.items():
            totals_view = total_counts[
                np.searchsorted(distinct, _hash_lower_bound(pass_index, passes)) :
            ]
            pass_counts = slot_counts[n - 1 :: order]
            totals_view[: len(pass_counts)] += pass_counts[: len(totals_view)]
        sorted_counts = np.repeat(total_counts, local_counts)
        if leave_one_out:
            in_doc_counts = _run_lengths(
                is_first | ragged.run_start_mask(doc_indices[starts][sort_indices])
            )
            sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.empty_like(sorted_counts)
        counts[sort_indices] = sorted_counts
        if n == 1:
            n_unknown = np.bincount(
                doc_indices[starts[counts == 0]], minlength=len(block.sizes)
            )
        ends = starts + n - 1
        scores[ends] = np.where(
            counts > 0, counts / context_counts[starts], backoff * scores[ends]
        )
        context_counts[starts] = np.maximum(counts, 1)
    log_scores = np.bincount(doc_indices, np.log10(scores), len(block.sizes)).astype(
        float
    )
    doc_ids = pa.array(block.doc_ids, pa.int64())
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": block.sizes,
            "n_unknown": n_unknown,
            "log10_score": log_scores,
        }
    )


def _run_lengths(is_first: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_first), append=len(is_first))


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array, so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_array(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).reshape(-1).view(dtype)
