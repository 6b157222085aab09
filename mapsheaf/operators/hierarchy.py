"""Ancestor resolution for parent-child hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    size,
    when,
)

from mapsheaf import runtime


def resolve_ancestors(
    nodes: DataFrame, id_column: str, parent_column: str
) -> DataFrame:
    """Return each node's ``ancestors``, nearest first, and the ``status`` of its ancestor chain.

    The status is 'rooted' if the chain ends at a node without a parent, 'orphan' if it ends at a node
    whose parent doesn't exist, and 'cycle', with null ancestors, if it never ends.

    Uses pointer jumping: each iteration appends the chain of the next ancestor, doubling the depth
    covered. If an iteration resolves no chains, no later one would, so the rest are marked as cycles.
    """
    chains = nodes.select(
        col(id_column).alias("node"),
        array(id_column).alias("chain"),
        col(parent_column).alias("next"),
        when(col(parent_column).isNull(), "rooted").alias("status"),
    )
    is_unresolved = col("status").isNull()
    while True:
        ancestor_chains = chains.toDF("next", "more", "beyond", "ending")
        extended = (
            chains.where(is_unresolved)
            .join(ancestor_chains, "next", "left")
            .select(
                "node",
                concat("chain", coalesce("more", array())).alias("chain"),
                col("beyond").alias("next"),
                when(col("more").isNull(), "orphan")
                .otherwise(col("ending"))
                .alias("status"),
                lit(True).alias("was_open"),
            )
        )
        chains, counts = runtime.checkpoint_with(
            extended.unionByName(
                chains.where(~is_unresolved), allowMissingColumns=True
            ),
            still_open=count_if(is_unresolved),
            finished=count_if(col("was_open") & ~is_unresolved),
        )
        chains = chains.drop("was_open")
        if not counts["still_open"] or not counts["finished"]:
            return chains.select(
                col("node").alias(id_column),
                coalesce("status", lit("cycle")).alias("status"),
                when(~is_unresolved, F.slice("chain", 2, size("chain"))).alias(
                    "ancestors"
                ),
            )
