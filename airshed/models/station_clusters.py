"""Cluster stations by the shape of their daily profile, independent of absolute pollution level."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airshed.operators.totals import mean_level
from airshed.schemas import STATION_KEYS
from airshed.storage.scratch import materialise

_HOURS = range(24)
_MAX_STEPS = 100

Centroid = Sequence[float]


def build_daily_profiles(totals: DataFrame) -> DataFrame:
    """Return ``hour_of_day`` means normalised by their ``mean_level`` for each station that covers all 24 hours."""
    return (
        totals.groupBy(*STATION_KEYS, col("hour_of_day").alias("hour"))
        .agg(mean_level().alias("level"))
        .groupBy(*STATION_KEYS)
        .agg(
            avg("level").alias("mean_level"),
            array_sort(collect_list(struct("hour", "level"))).alias("day"),
        )
        .filter("size(day) = 24 AND mean_level > 0")
        # Round so that profiles differing only by floating-point noise compare equal.
        .selectExpr(
            *STATION_KEYS,
            "mean_level",
            "transform(day.level, level -> round(level / mean_level, 12)) AS profile",
        )
    )


def cluster_stations(
    totals: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Run k-means on the daily profiles and return each station's cluster and ``distance`` to its centroid.

    ``totals`` must hold a single pollutant, aggregated by ``hour_of_day``. The result has fewer than
    ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialise(build_daily_profiles(totals))
    centroids = [[1.0] * len(_HOURS)]
    if not profiles.isEmpty():
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        # The default solver fails if there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters, maxIter=_MAX_STEPS, tol=1e-5, seed=seed, solver="row"
        ).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    assignments, centroids = _refine_clusters(profiles, centroids, num_clusters)
    assigned_centroid = _centroids_literal(centroids)[col("cluster")]
    return assignments.select(
        *STATION_KEYS,
        "mean_level",
        "cluster",
        _distance_to_centroid(assigned_centroid).alias("distance"),
    )


def _refine_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> tuple[DataFrame, list[Centroid]]:
    """Assign profiles to clusters and return the assignments with the exact mean of each cluster.

    MLlib can leave a cluster empty, or find too few centroids when many profiles are identical. In that case
    the profile farthest from its centroid seeds a new cluster, and assignment repeats until convergence.
    """
    for _ in range(_MAX_STEPS):
        assignments = _assign_clusters(profiles, centroids)
        mean = array(*(expr(f"avg(profile[{hour}])") for hour in _HOURS)).alias("mean")
        farthest = F.max(struct("distance", "profile")).alias("farthest")
        cluster_stats = sorted(
            assignments.groupBy("cluster").agg(mean, farthest).take(num_clusters)
        )
        if not cluster_stats:
            return assignments, centroids
        new_centroids = [row.mean for row in cluster_stats]
        outlier = max(row.farthest for row in cluster_stats)
        if len(new_centroids) < num_clusters and outlier.distance > 1e-12:
            new_centroids.append(outlier.profile)
        elif (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) < 1e-4
        ):
            return assignments, new_centroids
        centroids = new_centroids
    raise RuntimeError(f"the clusters did not settle in {_MAX_STEPS} steps")


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    return profiles.withColumn(
        "distances", transform(_centroids_literal(centroids), _distance_to_centroid)
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
    )


def _centroids_literal(centroids: list[Centroid]) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")


def _distance_to_centroid(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
