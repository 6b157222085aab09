"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

See Ding et al., "Fewer truncations improve language modeling", 2024, and Csirik and Johnson, "Bounded space on-line bin
packing: best is better than first", 2001.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.kernels import ragged
from mapsheaf.llm import documents, tokens
from mapsheaf.sources import storage

MAX_OPEN_BINS = 2048
PIECES_PER_STREAM = 32_768

_CHUNK_BYTES = 4 << 20


class BestFitPacker:
    """Online best-fit bin packer with at most ``open_bins`` open bins; at the limit, the fullest is permanently closed.

    Bit f of a bitset is set if some open bin has exactly f free space, so the best fit is the lowest set bit at or
    above an item's length, and the fullest bin is the lowest set bit overall. Ties are broken in FIFO order.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.n_open = self.n_bins = 0
        self._free_spaces = 0
        self._bins_by_free: defaultdict[int, deque[int]] = defaultdict(deque)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit in a sequence of {self.capacity}"
            )
        if candidate_bits := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.open_bins and length < self.capacity:
                self._take(_lowest_set_bit(self._free_spaces))
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if remaining := free_space - length:
            self._bins_by_free[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.popleft()


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | os.PathLike, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity``; only the last may be shorter.

    Returns one row per piece: doc_id, the zero-based ``piece`` index, its ``start`` offset in the document's tokens,
    its ``length`` and its token ``ids`` as little-endian uint32. An empty text yields one piece with only ``end_id``.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        storage.read(storage.normalize(tokenizer_file)).decode()
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = tokens.shared_encoder(tokenizer_json.value)(chunk["text"])
        doc_offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
        sizes = np.diff(doc_offsets) + 1
        n_pieces = -(-sizes // capacity)
        doc_indices = ragged.owners(n_pieces)
        piece_indices = ragged.concat_ranges(np.zeros_like(sizes), n_pieces)
        lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
        buffers = [
            None,
            pa.array(4 * ragged.offsets(lengths), pa.int32()).buffers()[1],
            pa.py_buffer(ids.astype("<u4")),
        ]
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return documents.map_chunks(
        docs.select(documents.doc_id(), documents.utf8_bytes()),
        tokenize_chunk,
        schema,
        _CHUNK_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_stream: int = PIECES_PER_STREAM,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Sequences are filled contiguously from 0.

    Rows are hash-partitioned into streams of about ``pieces_per_stream``, each packed by one ``BestFitPacker``. A
    stream is processed in waves sorted by descending length, each small enough that the bins of its long pieces are
    still open when its short pieces arrive. Duplicate rows are packed individually, and a null length is treated as 0.
    Other columns are passed through; existing ``sequence_id`` and ``offset`` columns are replaced. The result does not
    depend on the input partitioning.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("There must be room for a token and at least one open bin")
    runtime.ship_package(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    row_counts = (
        rows.groupBy("row")
        .agg(count("*").alias("copies"))
        .withColumn("key", monotonically_increasing_id())
    )
    distinct_rows, metrics = documents.checkpoint_with_metrics(
        row_counts, n=coalesce(F.sum("copies"), lit(1))
    )
    n_streams = math.ceil(metrics["n"] / pieces_per_stream)
    n_waves = math.ceil(metrics["n"] / n_streams / (2 * open_bins))

    # Pack only the sizes, not the full rows. Salting with the copy index spreads duplicates across all streams.
    size = coalesce(col("row.length").cast("bigint"), lit(0)).alias("size")
    copies = documents.explode_copies(
        distinct_rows.select("key", "copies", size, xxhash64("row").alias("hash"))
    )
    bucket = pmod(xxhash64("hash", "copy"), n_streams * n_waves)
    bucketed = copies.select(
        "key",
        "size",
        "hash",
        (bucket % n_streams).cast("int").alias("stream"),
        bucket.alias("wave"),
    )
    sorted_streams = bucketed.repartitionById(n_streams, "stream").sortWithinPartitions(
        "wave", desc("size"), "hash"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        for batch in filter(len, batches):
            bin_ids, offsets = np.array(
                [packer.place(size) for size in batch["size"].to_pylist()]
            ).T
            sequence_ids = bin_ids * n_streams + batch["stream"].to_numpy()
            yield pa.record_batch(
                {"key": batch["key"], "sequence_id": sequence_ids, "offset": offsets}
            )

    assignments = sorted_streams.mapInArrow(
        pack_partition, "key bigint, sequence_id bigint, offset bigint"
    )
    return assignments.join(distinct_rows.hint("merge"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence_id, with ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    grouped = packed.groupBy("sequence_id").agg(pieces)
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return grouped.select("sequence_id", ids, *boundary_cols)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
