"""Graph analysis of the street table. Streets are connected where their endpoints match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from mapsheaf import runtime
from mapsheaf.functions import geometry, measures
from mapsheaf.model import GEOMETRY, POLYLINE
from mapsheaf.operators.joins import skew_aware_join
from mapsheaf.operators.networks import (
    ARCS_PER_BLOCK,
    connected_components,
    shortest_distances,
)
from mapsheaf.plans.inputs import STREETS

__all__ = ["street_components", "street_reach", "approx_length_quantiles"]

TYPICAL_STREET_KM = 0.5
QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
# The rank error is at most the number of streets divided by this value.
QUANTILE_ACCURACY = 5_000


def street_components(
    spark: SparkSession, data_dir: str, block_size: tuple[int, int] = ARCS_PER_BLOCK
) -> DataFrame:
    """Assign each street to its connected component. Small components indicate digitising gaps."""
    streets = _read_street_links(spark, data_dir)
    root_keys = ["root_x", "root_y"]
    nodes = connected_components(streets, TYPICAL_STREET_KM, block_size)
    streets_with_root = streets.join(nodes.toDF("x1", "y1", *root_keys), ["x1", "y1"])
    component_stats = streets_with_root.groupBy(*root_keys).agg(
        F.min("street_id").alias("component_id"),
        count("*").alias("n_streets"),
        F.sum("cost").alias("component_km"),
    )
    # Most streets belong to one component, so the join key is heavily skewed.
    streets_with_stats = skew_aware_join(
        streets_with_root, runtime.checkpoint(component_stats), root_keys
    )
    return streets_with_stats.select(
        "street_id", "component_id", "n_streets", "component_km"
    )


def street_reach(
    spark: SparkSession, data_dir: str, block_size: tuple[int, int] = ARCS_PER_BLOCK
) -> DataFrame:
    """Compute the driving distance from the nearest trunk road to each street's endpoints, respecting one-way streets."""
    streets = _read_street_links(
        spark,
        data_dir,
        "one_way",
        col("road_class").eqNullSafe("trunk").alias("from_origin"),
    )
    forward_arcs = streets.select("x1", "y1", "x2", "y2", "cost", "from_origin")
    # Both endpoints of a trunk road are source nodes, so a reverse arc on a one-way trunk can't shorten any path.
    bidirectional_streets = streets.where(
        ~col("one_way").eqNullSafe(True) | col("from_origin")
    )
    arcs = forward_arcs.union(
        bidirectional_streets.select("x2", "y2", "x1", "y1", "cost", "from_origin")
    )
    distances = runtime.checkpoint(
        shortest_distances(arcs, TYPICAL_STREET_KM, block_size)
    )
    return (
        streets.join(distances.toDF("x1", "y1", "start_km"), ["x1", "y1"], "left")
        .join(distances.toDF("x2", "y2", "end_km"), ["x2", "y2"], "left")
        .select("street_id", "start_km", "end_km")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate street length quantiles per road class, using mergeable sketches to avoid a sort."""
    lengths = STREETS.read_usable(
        spark, data_dir, "road_class", measures.length(GEOMETRY, POLYLINE).alias("km")
    )
    quantiles = percentile_approx("km", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return lengths.groupBy("road_class").agg(
        count("*").alias("n_streets"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("km").alias("max_km"),
    )


def _read_street_links(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read each valid street as an arc from (x1, y1) to (x2, y2), with its length as ``cost``."""
    geom = col(GEOMETRY)
    endpoints = enumerate(geometry.line_endpoints(geom), start=1)
    ordinates = [
        vertex[axis].alias(f"{name}{endpoint_no}")
        for endpoint_no, vertex in endpoints
        for axis, name in enumerate("xy")
    ]
    cost = measures.length(GEOMETRY, POLYLINE).alias("cost")
    return runtime.checkpoint(
        STREETS.read_usable(spark, data_dir, *ordinates, cost, *columns)
    )
