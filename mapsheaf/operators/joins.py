"""Join helpers for cases where Spark's default plan performs poorly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``right`` to ``left`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark only splits a skewed partition when both sides of the join read directly from a shuffle, which
    isn't the case after an aggregation on the join key. Rebalancing ``right`` adds that shuffle.
    """
    return left.join(right.hint("rebalance"), list(keys), how)


def co_partition(
    dfs: Sequence[DataFrame], keys: Sequence[str], min_partitions: int = 1
) -> list[DataFrame]:
    """Co-partition DataFrames for a join that compares many pairs per key and has no hot keys.

    Spark sizes partitions by input bytes and would coalesce such a join into too few. Callers should also add a
    join hint, or Spark may broadcast one side without accounting for the number of rows it will be exploded into.
    """
    n_partitions = max(
        min_partitions,
        int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return [df.repartition(n_partitions, *keys) for df in dfs]
