"""K-means clustering that returns cluster assignments as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.scratch import materialize, scratch_scope

Centroid = Sequence[float]


def k_means(df: DataFrame, features: Sequence[Column], num_clusters: int) -> Column:
    """Fit k-means on ``features`` and return a cluster ID column, with IDs ordered by centroid coordinate sum.

    Duplicate points are first aggregated into one weighted point. All ``num_clusters`` clusters are
    non-empty if there are at least that many distinct points.
    """
    with scratch_scope(df.sparkSession):
        points = materialize(df.groupBy(F.array(*features).alias("features")).count())
        if points.isEmpty():
            return F.lit(0)
        estimator = KMeans(k=num_clusters, weightCol="count", seed=0, tol=0.01)
        model = estimator.fit(
            points.withColumn("features", array_to_vector("features"))
        )
        centroids = _reseed_empty_clusters(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_clusters,
        )
    return _nearest_centroid(features, sorted(centroids, key=sum))[0]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed empty or missing clusters with the points farthest from their assigned centroids."""
    features = [F.col("features")[axis] for axis in range(len(centroids[0]))]
    while True:
        centroids = sorted(centroids, key=sum)
        cluster_id, distance = _nearest_centroid(features, centroids)
        clusters = (
            points.select(
                "features", cluster_id.alias("number"), distance.alias("distance")
            )
            .groupBy("number")
            .agg(
                F.max("distance").alias("radius"),
                F.max_by("features", "distance").alias("farthest"),
            )
            .collect()
        )
        widest_cluster = max(clusters, key=lambda cluster: cluster.radius)
        assigned_centroids = [
            centroids[cluster_id]
            for cluster_id in sorted(cluster.number for cluster in clusters)
        ]
        if len(assigned_centroids) == num_clusters or widest_cluster.radius == 0:
            return assigned_centroids
        centroids = [*assigned_centroids, widest_cluster.farthest]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> tuple[Column, Column]:
    """Return the index of the nearest centroid and the squared distance to it."""
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    min_distance = F.array_min(distances)
    return (F.array_position(distances, min_distance) - 1).cast("int"), min_distance
