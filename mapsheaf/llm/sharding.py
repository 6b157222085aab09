"""Shard documents with jump consistent hashing, so shards can be added without a full reshuffle.

See Lamping and Veach, "A fast, minimal memory, consistent hash algorithm", 2014.
"""

from __future__ import annotations

import math
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.llm import documents
from mapsheaf.sources.tables import StoredTable

ROWS_PER_SECTION = 100_000

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
_MIN_SECTION_BITS = 6


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last pseudo-random jump target below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + 1
        targets = (shards[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def with_shard(
    df: DataFrame, n_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a zero-based shard column that depends only on the ``key`` column and ``n_shards``. No shuffle is needed.

    Adding a shard moves an equal fraction of keys from each existing shard to the new one; no other keys move. Keys are
    hashed as strings, so widening the key type does not change the assignment. Null is treated like any other key. An
    existing column called ``name`` is replaced.
    """
    runtime.ship_package(df.sparkSession)
    return df.withColumn(name, _shard_for_key(key, n_shards))


def with_slot(df: DataFrame, rows_per_section: int = ROWS_PER_SECTION) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each ``shard``, ordered by the hash of the full row.

    To avoid sorting a whole shard in one task, each shard is partitioned into sections by the leading bits of the hash,
    and each section is offset by the cumulative row count of the preceding ones. Duplicate rows are collapsed for
    numbering and then expanded into consecutive slots.
    """
    df = df.drop("slot")
    hashed_df = df.select(
        "shard", struct("*").alias("row"), xxhash64("*").alias("hash")
    )
    distinct_df, metrics = runtime.checkpoint_with(
        hashed_df.groupBy("shard", "row", "hash").agg(count("*").alias("copies")),
        n_rows=count("*"),
        n_shards=coalesce(F.max("shard") + 1, lit(1)),
    )
    section_bits = max(
        math.ceil(
            metrics["n_rows"] / metrics["n_shards"] / rows_per_section
        ).bit_length(),
        _MIN_SECTION_BITS,
    )
    distinct_df = distinct_df.withColumn(
        "section", shiftright("hash", 64 - section_bits)
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("copies").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("copies")

    sizes_df = distinct_df.groupBy("shard", "section").agg(
        F.sum("copies").alias("copies")
    )
    offsets_df = sizes_df.select(
        "shard",
        "section",
        count_preceding(Window.partitionBy("shard").orderBy("section")).alias("start"),
    )
    first_slot = col("start") + count_preceding(
        Window.partitionBy("shard", "section").orderBy("hash", "row")
    )
    numbered_df = distinct_df.join(offsets_df, ["shard", "section"]).select(
        "row", "copies", first_slot.alias("first")
    )
    return documents.explode_copies(numbered_df).select(
        "row.*", (col("first") + col("copy")).alias("slot")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write all rows and columns to ``path`` as Parquet files partitioned by ``shard``.

    Large shards are written by multiple tasks. The write is atomic, and ``path`` must not already contain shards. Empty
    input produces empty shards.
    """
    table = _get_shard_table(df.sparkSession, path)
    if table.labels():
        raise FileExistsError(f"{path} holds shards already")
    _append_shards(table, with_shard(df, n_shards, key), n_shards, key)


def add_shards(spark: SparkSession, path: str, n_shards: int) -> None:
    """Increase the number of shards at ``path`` to ``n_shards``. This is a no-op if the count already matches.

    Only rows assigned to the new shards are shuffled and written. Existing files are never modified: a reassigned row
    leaves a stale copy in its original file, which ``read_shards`` filters out.
    """
    table = _get_shard_table(spark, path)
    n_existing, key = _layout(table, path)
    if n_shards < n_existing:
        raise ValueError(
            f"{path} has {n_existing} shards already, and shards can only be appended"
        )
    if n_shards > n_existing:
        resharded_df = with_shard(read_shards(spark, path), n_shards, key)
        _append_shards(
            table, resharded_df.where(col("shard") >= n_existing), n_shards, key
        )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows at ``path`` with their current ``shard``. Filtering on ``shard`` prunes partitions."""
    runtime.ship_package(spark)
    table = _get_shard_table(spark, path)
    n_shards, key = _layout(table, path)
    return table.read().where(col("shard") == _shard_for_key(key, n_shards))


def _shard_for_key(key: str, n_shards: int) -> Column:
    if n_shards < 1:
        raise ValueError("There must be at least one shard")

    @arrow_udf("int")
    def assign_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return assign_shard(xxhash64(col(key).cast("string")))


def _get_shard_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ["shard"])


def _append_shards(
    table: StoredTable, sharded_df: DataFrame, n_shards: int, key: str
) -> None:
    table.append(
        sharded_df.hint("rebalance", "shard"), label=f"{n_shards}-{quote(key, safe='')}"
    )


def _layout(table: StoredTable, path: str) -> tuple[int, str]:
    """Return the current shard count and key column name, parsed from the table's write labels."""
    layouts = [
        (int(n_shards), unquote(key))
        for n_shards, key in (label.split("-", 1) for label in table.labels())
    ]
    if not layouts:
        raise FileNotFoundError(f"No shards are stored at {path}")
    return max(layouts)
