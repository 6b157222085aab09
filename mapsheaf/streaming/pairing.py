"""Stateful pairing of a delivered set's .dbf and .shp: buffer the first file until the second arrives."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mapsheaf import runtime
from mapsheaf.sources.deliveries import SET_KEY, filter_delivery_files
from mapsheaf.streaming.copies import deduplicate_within_batches

# Session settings for ``stream_ready_sets``. Spark batches a stateful operator's output by row count, not by bytes.
PAIRING_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}

_FILE_STATE_SCHEMA = "ending string, content binary, issued bigint, arrived bigint"
_READY_SET_SCHEMA = "delivery_id bigint, stem string, dbf binary, shp binary, issued bigint, ready bigint, is_ready boolean"
_RELEASED_STATE = (None, None, None, None)
_NOT_READY_VALUES = (b"", b"", 0, 0, False)


def stream_ready_sets(files_df: DataFrame, layer: str) -> DataFrame:
    """Emit one row per set of a layer, in the first micro-batch in which both its .dbf and .shp have arrived.

    Rows are like those of ``pair_files``, plus ``ready_at``, the later arrival time. The second file can be
    arbitrarily late, so state never times out. Once a set is emitted, its state is replaced by a tombstone
    with no file content, which is kept to drop later duplicates.
    """
    runtime.ship_package(files_df.sparkSession)
    layer_files_df = filter_delivery_files(files_df, ("dbf", "shp"), layer).select(
        *SET_KEY,
        "ending",
        "file_bytes",
        unix_micros("issued_at").alias("issued"),
        unix_micros("arrived_at").alias("arrived"),
    )
    paired_df = (
        deduplicate_within_batches(layer_files_df, [*SET_KEY, "ending"])
        .groupBy(*SET_KEY)
        .applyInPandasWithState(
            _pair_set_files,
            _READY_SET_SCHEMA,
            _FILE_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return paired_df.where("is_ready").select(
        *SET_KEY,
        timestamp_micros("issued").alias("issued_at"),
        timestamp_micros("ready").alias("ready_at"),
        "dbf",
        "shp",
        lit(True).alias("has_dbf"),
        lit(True).alias("has_shp"),
    )


def _pair_set_files(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a row for every set, ready or not, as Spark buffers state updates in the worker until enough rows are output."""
    row = (*key, *_update_pairing_state(arrivals, state))
    yield pd.DataFrame(
        [row], columns=[*SET_KEY, "dbf", "shp", "issued", "ready", "is_ready"]
    )


def _update_pairing_state(arrivals: Iterator[pd.DataFrame], state: GroupState) -> tuple:
    previous_state = tuple(state.get) if state.exists else None
    if previous_state == _RELEASED_STATE:
        return _NOT_READY_VALUES
    files_by_extension = {previous_state[0]: previous_state} if previous_state else {}
    for pdf in arrivals:
        for file in zip(
            *(
                pdf[name].tolist()
                for name in ("ending", "file_bytes", "issued", "arrived")
            )
        ):
            files_by_extension.setdefault(file[0], file)
    if len(files_by_extension) == 1:
        state.update(*files_by_extension.values())
        return _NOT_READY_VALUES
    state.update(_RELEASED_STATE)
    (_, dbf, issued, dbf_arrived), (_, shp, _, shp_arrived) = (
        files_by_extension["dbf"],
        files_by_extension["shp"],
    )
    return dbf, shp, issued, max(dbf_arrived, shp_arrived), True
