"""Behavioural user segmentation with k-means across all apps.

Clusters are initialized from quantile buckets of overall activity rather than from random points,
so results are deterministic and a single outlier cannot take up a whole segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.records import is_component_use, is_page_view
from footfall.runtime.actions import cached
from footfall.runtime.scratch import materialize
from footfall.schema import SESSION_KEYS, USER_KEYS

USAGE_COLUMNS = ("active_days", "sessions", "page_views", "component_events")

Centroids = Sequence[Sequence[float]]


def segment_users(
    events: DataFrame, num_segments: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Return each user's ``USAGE_COLUMNS`` and ``segment``, numbered from least to most active.

    Features are ``ln(1 + count)``. Users with identical counts are collapsed into one weighted
    point, so each iteration scans far fewer rows than there are users. The fit converges when the
    fraction of users closer to another segment's mean than to their own is at most ``tolerance``.
    """
    user_usage = materialize(_aggregate_usage(events), "usage-counts")
    with cached(
        user_usage.groupBy(*USAGE_COLUMNS).agg(F.count("*").alias("weight"))
    ) as points:
        centroids = [
            row[0] for row in points.select(_feature_vector()).take(num_segments + 1)
        ]
        if len(centroids) > num_segments:
            centroids = _fit_kmeans(points, num_segments, tolerance)
    return user_usage.withColumn(
        "segment", _nearest_centroid(_sort_centroids(centroids))
    )


def _aggregate_usage(events: DataFrame) -> DataFrame:
    daily_usage = events.groupBy(*USER_KEYS, "log_date").agg(
        F.count_if(is_page_view()).alias("page_views"),
        F.count_if(is_component_use()).alias("component_events"),
    )
    return (
        daily_usage.unionByName(
            events.select(*SESSION_KEYS).distinct(), allowMissingColumns=True
        )
        .groupBy(*USER_KEYS)
        .agg(
            F.count("log_date").alias("active_days"),
            F.count("session_id").alias("sessions"),
            F.sum("page_views").alias("page_views"),
            F.sum("component_events").alias("component_events"),
        )
    )


def _fit_kmeans(points: DataFrame, num_segments: int, tolerance: float) -> Centroids:
    """Run Lloyd's algorithm. Each iteration reduces the squared error, so the loop terminates."""
    assignment = _activity_band(points, num_segments)
    centroids = []
    means, _ = _update_centroids(points, assignment, assignment)
    while True:
        next_centroids = _sort_centroids(
            _reseed_empty_clusters(points, means, num_segments)
        )
        no_empty_clusters = len(centroids) == len(means) == num_segments
        means, reassigned_fraction = _update_centroids(
            points, assignment, _nearest_centroid(next_centroids)
        )
        if no_empty_clusters and reassigned_fraction <= tolerance:
            return centroids
        assignment = _nearest_centroid(next_centroids)
        centroids = next_centroids


def _activity_band(points: DataFrame, num_bands: int) -> Column:
    # Round so that the exact percentile holds only a few thousand distinct values in memory.
    activity = F.round(sum(map(F.log1p, USAGE_COLUMNS)), 2)
    quantiles = [i / num_bands for i in range(1, num_bands + 1)]
    upper_bounds = points.agg(
        F.percentile(activity, quantiles, F.col("weight"))
    ).first()[0]
    return sum((activity > bound).cast("int") for bound in upper_bounds)


def _update_centroids(
    points: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[Centroids, float]:
    """Return the cluster means under the new assignment and the fraction of users reassigned."""
    weight = F.col("weight")
    mean = F.array(
        *(
            F.expr(f"sum(weight * log1p({name})) / sum(weight)")
            for name in USAGE_COLUMNS
        )
    )
    reassigned_count = F.sum(weight * (old_assignment != new_assignment).cast("int"))
    cluster_stats = (
        points.groupBy(new_assignment)
        .agg(mean, reassigned_count, F.sum(weight))
        .collect()
    )
    _, means, reassigned_counts, cluster_sizes = zip(*cluster_stats)
    return means, sum(reassigned_counts) / sum(cluster_sizes)


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < num_segments:
        distance_and_point = F.struct(
            F.array_min(_squared_distances(centroids)), _feature_vector().alias("point")
        )
        centroids = [
            *centroids,
            points.agg(F.max(distance_and_point)["point"]).first()[0],
        ]
    return centroids


def _sort_centroids(centroids: Centroids) -> Centroids:
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))


def _feature_vector() -> Column:
    return F.array(*map(F.log1p, USAGE_COLUMNS))


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(USAGE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
