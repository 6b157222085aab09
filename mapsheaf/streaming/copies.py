"""Map-side deduplication ahead of a stateful operator."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapsheaf import runtime


def deduplicate_within_batches(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle. Rows with equal keys must be duplicates.

    Unlike aggregations, Spark's stateful operators do no map-side reduction, so all duplicates of a
    hot key would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    runtime.ship_package(stream_df.sparkSession)
    return stream_df.mapInArrow(deduplicate, stream_df.schema)
