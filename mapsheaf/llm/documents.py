"""Helpers for building document keys, processing text in Python in small chunks, and checkpointing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.kernels import ragged

CHUNK_BYTES = 1 << 20
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def utf8_bytes(name: str = "text") -> Column:
    """Return a text column as binary. Unlike a string, it can be passed to Python even if it isn't valid UTF-8."""
    return text(name).cast("binary").alias(name)


def identity() -> Column:
    """Return a non-null join key that only duplicate documents share, even if ``doc_id`` isn't unique."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("document")


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` keys in ``excluded_df``. A small key set needs no shuffle."""
    lookup_df = runtime.checkpoint_lookup_table(excluded_df.select("document"))
    return (
        docs
        if lookup_df is None
        else docs.join(lookup_df, identity() == lookup_df["document"], "left_anti")
    )


def explode_copies(counts_df: DataFrame, step: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index, without building one large array."""
    last_copy = col("copies") - 1
    blocks_df = counts_df.withColumn(
        "copy", explode(sequence(lit(0), last_copy, lit(step)))
    )
    return blocks_df.withColumn(
        "copy", explode(sequence("copy", least(last_copy, col("copy") + (step - 1))))
    )


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``text``."""
    for batch in filter(len, batches):
        byte_offsets = ragged.offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(ragged.run_start_mask(byte_offsets // size)), len(batch)]
        ):
            yield batch[start:stop]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, Any]],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and build a DataFrame from the columns it returns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in chunks(batches, size))

    runtime.ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files."""
    with runtime.defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return runtime.checkpoint(df)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` like ``checkpoint_and_cleanup`` and compute aggregate metrics in the same pass."""
    with runtime.defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return runtime.checkpoint_with(df, **metrics)
