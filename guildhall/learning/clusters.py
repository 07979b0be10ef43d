"""Weighted k-means over an array column."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    count,
    lit,
    transform,
    zip_with,
)

from guildhall.storage.scratch import materialize_with_metrics


def fit_centroids(
    df: DataFrame, point: Column, weight: Column, k: int
) -> list[list[float]]:
    """Fit at most ``k`` centroids, after merging duplicate points and summing their weights."""
    points, metrics = materialize_with_metrics(
        df.groupBy(point.alias("features")).agg(F.sum(weight).alias("weight")),
        n=count("*"),
    )
    if metrics["n"] <= k:
        # One centroid per point gives zero error, and MLlib can't fit a single point.
        return sorted(row.features for row in points.collect())
    vectors = points.withColumn("features", array_to_vector("features"))
    model = KMeans(k=k, weightCol="weight", seed=0, tol=0.01).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid closest to ``point``."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(lit(centroids), squared_distance)
    return array_position(distances, array_min(distances))
