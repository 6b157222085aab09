"""k-means clustering of 2D points that guarantees distinct centroids and no empty clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, get, lit, struct

from mapsheaf import runtime
from mapsheaf.functions.measures import squared_distance

Centroid = tuple[float, float]


def with_kmeans_clusters(
    points: DataFrame, k: int, tolerance: float = 0.002, seed: int = 1
) -> DataFrame:
    """Add centre_no, centre_x and centre_y of the nearest of ``k`` centroids to each point (x, y).

    With fewer than ``k`` distinct positions, each position becomes a centroid. Training stops when
    moving the centroids to their cluster means would reduce the sum of squared distances by less
    than the fraction ``tolerance``.
    """
    positions, metrics = runtime.checkpoint_with(
        points.groupBy("x", "y").agg(count("*").alias("weight")), n=count("*")
    )
    if metrics["n"] <= k:
        centroids = sorted((row.x, row.y) for row in positions.collect())
    else:
        vectors = positions.withColumn("features", array_to_vector(array("x", "y")))
        model = KMeans(k=k, seed=seed, maxIter=10, weightCol="weight").fit(vectors)
        centroids = _refine_centroids(
            positions,
            [tuple(map(float, centroid)) for centroid in model.clusterCenters()],
            k,
            tolerance,
        )
    lookup = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    assigned = points.withColumn(
        "centre_no", _nearest_centroid(centroids or [(0.0, 0.0)])["number"]
    )
    return assigned.withColumns(
        {
            f"centre_{name}": get(lookup, "centre_no")[axis]
            for axis, name in enumerate("xy")
        }
    )


def _refine_centroids(
    positions: DataFrame, centroids: list[Centroid], k: int, tolerance: float
) -> list[Centroid]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the farthest points of other clusters."""
    weight = col("weight")
    nearest = col("nearest")
    while True:
        clusters = (
            positions.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(nearest["number"].alias("number"))
            .agg(
                F.sum(weight).alias("weight"),
                (F.sum(weight * col("x")) / F.sum(weight)).alias("x"),
                (F.sum(weight * col("y")) / F.sum(weight)).alias("y"),
                F.sum(weight * nearest["cost"]).alias("cost"),
                F.max(struct(nearest["cost"], "x", "y")).alias("worst"),
            )
            .collect()
        )
        cost_reduction = sum(
            row.weight
            * abs(complex(row.x, row.y) - complex(*centroids[row.number])) ** 2
            for row in clusters
        )
        means = [(row.x, row.y) for row in sorted(clusters)]
        if len(clusters) == k and (
            cost_reduction <= tolerance * sum(row.cost for row in clusters)
            or means == centroids
        ):
            return centroids
        farthest_points = sorted((row.worst for row in clusters), reverse=True)
        centroids = means + [
            (position.x, position.y)
            for position in farthest_points[: k - len(clusters)]
        ]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared distance to the nearest centroid (``cost``) and its index (``number``)."""
    candidates = [
        struct(
            squared_distance(col("x") - x, col("y") - y).alias("cost"),
            lit(index).alias("number"),
        )
        for index, (x, y) in enumerate(centroids)
    ]
    return array_min(array(*candidates))
