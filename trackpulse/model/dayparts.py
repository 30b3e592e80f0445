"""Cluster tracks by the time-of-day distribution of their events."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, count_if, lit, struct

from trackpulse.functions.times import hour_of_day
from trackpulse.model.dataset import SEED
from trackpulse.plans.events import has_valid_dedup_key, deduplicate_retries
from trackpulse.session import cached, materialize

_DAYPART_HOURS = 6
_SHARE_COLUMN_START_HOURS = {
    f"share_{hour:02d}": hour for hour in range(0, 24, _DAYPART_HOURS)
}
_PROFILES_PER_TASK = 200_000
_TOLERANCE = 5e-4


def build_daypart_profiles(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute the share of events per six-hour daypart for tracks with at least ``min_events``."""
    hour = col("hour")
    event_hours = deduplicate_retries(
        events.filter(has_valid_dedup_key()),
        "track_id",
        hour_of_day(col("event_epoch")).alias("hour"),
    )
    shares = [
        (count_if(hour.between(start, start + _DAYPART_HOURS - 1)) / count("*")).alias(
            name
        )
        for name, start in _SHARE_COLUMN_START_HOURS.items()
    ]
    profiles = event_hours.groupBy("track_id").agg(
        count("*").alias("event_count"), *shares
    )
    return profiles.filter(col("event_count") >= min_events)


def cluster_tracks(
    events: DataFrame, num_clusters: int = 4, min_events: int = 10
) -> DataFrame:
    """Build daypart profiles and assign each a ``cluster_id`` using reproducible k-means."""
    profiles = materialize(build_daypart_profiles(events, min_events))
    features = array_to_vector(array(*_SHARE_COLUMN_START_HOURS))
    distinct_profiles = profiles.groupBy(*_SHARE_COLUMN_START_HOURS).agg(
        count("*").alias("weight")
    )
    num_points = distinct_profiles.count()
    if num_points < 2:
        return profiles.withColumn("cluster_id", lit(0))

    # MLlib seeds its sampling per partition, so partitioning and order must depend only on the data.
    partitioned = distinct_profiles.repartition(
        math.ceil(num_points / _PROFILES_PER_TASK), *_SHARE_COLUMN_START_HOURS
    )
    with cached(
        partitioned.sortWithinPartitions(*_SHARE_COLUMN_START_HOURS).withColumn(
            "features", features
        )
    ) as points:
        estimator = KMeans(
            k=min(num_clusters, num_points),
            seed=SEED,
            maxIter=100,
            tol=_TOLERANCE,
            weightCol="weight",
        )
        initial_centroids = [
            centroid.tolist() for centroid in estimator.fit(points).clusterCenters()
        ]
        centroids = refine_centroids(points, initial_centroids, estimator.getK())
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)["cluster_id"])


def refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list]:
    """Run k-means iterations until they converge on ``num_clusters`` non-empty clusters.

    Poor initialization can leave a cluster empty. Its centroid is moved to the point farthest from
    its assigned centroid. Like every other step, this lowers the cost, so the loop terminates.
    """
    weighted_means = [
        F.sum(col(name) * col("weight")) / F.sum("weight")
        for name in _SHARE_COLUMN_START_HOURS
    ]
    while True:
        cluster_stats = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.cluster_id")
            .agg(
                array(*weighted_means),
                F.max(array("nearest.distance", *_SHARE_COLUMN_START_HOURS)),
            )
            .collect()
        )
        new_centroids = {cluster_id: mean for cluster_id, mean, _ in cluster_stats}
        shifts = [
            math.dist(mean, centroids[cluster_id])
            for cluster_id, mean in new_centroids.items()
        ]
        if len(new_centroids) == num_clusters and max(shifts) <= _TOLERANCE:
            return centroids
        farthest_point = max(outlier for _, _, outlier in cluster_stats)[1:]
        centroids = [
            new_centroids.get(cluster_id, farthest_point)
            for cluster_id in range(num_clusters)
        ]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""

    def build_distance_struct(cluster_id: int, centroid: list[float]) -> Column:
        distance = sum(
            (col(name) - share) ** 2
            for name, share in zip(_SHARE_COLUMN_START_HOURS, centroid)
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster_id"))

    return array_min(
        array(*map(build_distance_struct, range(len(centroids)), centroids))
    )
