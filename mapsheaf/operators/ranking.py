"""Skew-tolerant ordered operations within groups, which avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from mapsheaf import runtime


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, *aggregates: Column
) -> DataFrame:
    """Return the row with the minimum ``order`` per key, plus any ``aggregates`` over all rows of that key.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles very little data.
    """
    return _aggregate_per_key(
        df, keys, min_by(_non_key_struct(df, keys), order), aggregates
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, *aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the maximum ``order``."""
    return _aggregate_per_key(
        df, keys, max_by(_non_key_struct(df, keys), order), aggregates
    )


def with_running_total_and_next(
    df: DataFrame, key: str, order: Sequence[str], amount: Column, value: Column
) -> DataFrame:
    """Add the ``running_total`` of ``amount`` and the ``next`` row's ``value``, per ``key`` and sorted by ``order``.

    Rows are range-partitioned, so a large group is spread over many tasks. One summary row per key and
    partition supplies the total of the preceding partitions and the first value of the following one.
    """
    partitioned = runtime.checkpoint(
        df.repartitionByRange(key, *order).withColumn("__range__", spark_partition_id())
    )
    summary_window = Window.partitionBy(key).orderBy("__range__")
    boundaries = (
        partitioned.groupBy(key, "__range__")
        .agg(
            F.sum(amount).alias("amount"),
            min_by(value, struct(*order)).alias("opening"),
        )
        .select(
            key,
            "__range__",
            F.sum("amount")
            .over(summary_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("__before__"),
            lead("opening").over(summary_window).alias("__after__"),
        )
        .where(col("__before__").isNotNull() | col("__after__").isNotNull())
    )
    local_window = Window.partitionBy(key, "__range__").orderBy(*order)
    local_total = F.sum(amount).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(boundaries, [key, "__range__"], "left").select(
        *df.columns,
        (local_total + coalesce("__before__", lit(0))).alias("running_total"),
        coalesce(lead(value).over(local_window), "__after__").alias("next"),
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], row: Column, aggregates: Sequence[Column]
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(row.alias("__row__"), *aggregates)
    return grouped.select(*keys, "__row__.*", *grouped.columns[len(keys) + 1 :])
