"""Spatial partitioning of points into compact, balanced blocks (sort-tile packing; Leutenegger et al., 1997)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, percentile_approx, size

QUANTILE_ACCURACY = 10_000


def with_balanced_blocks(points: DataFrame, blocks_per_axis: int) -> DataFrame:
    """Add ``block_no``, in the range [0, ``blocks_per_axis`` squared), to each point (x, y).

    Quantiles of x split the plane into strips, and quantiles of y split each strip into blocks. Blocks
    never overlap, and points at the same position share a block. Only the split points are collected
    to the driver. ``points`` is scanned three times, so it should be cheap to read.
    """
    quantiles = [i / blocks_per_axis for i in range(1, blocks_per_axis)]

    def bucket_index(axis: str, splits: Column) -> Column:
        return size(F.filter(splits, lambda split: split < col(axis)))

    (x_splits,) = points.agg(
        percentile_approx("x", quantiles, QUANTILE_ACCURACY)
    ).first()
    strips = points.withColumn(
        "strip", bucket_index("x", lit(x_splits).cast("array<double>"))
    )
    y_splits = dict(
        strips.groupBy("strip")
        .agg(percentile_approx("y", quantiles, QUANTILE_ACCURACY))
        .collect()
    )
    y_splits_lookup = lit(
        [y_splits.get(strip, []) for strip in range(blocks_per_axis)]
    ).cast("array<array<double>>")
    return strips.withColumn(
        "block_no",
        col("strip") * blocks_per_axis
        + bucket_index("y", get(y_splits_lookup, "strip")),
    ).drop("strip")
