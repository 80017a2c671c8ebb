"""Cluster facilities into peer groups with k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
    max_by,
    sqrt,
    when,
)

from wardlake.metrics.facilities import compute_facility_means
from wardlake.session import run_concurrently
from wardlake.sources.scratch import ScratchSpace

PEER_FEATURES = ("certified_beds", "nurse_hours", "turnover_pct", "overall_rating")

# Run k-means until the centroids converge to within floating-point summation error.
_NO_LIMIT = 2**31 - 1
_FLOAT_TOLERANCE = 1e-12

Point = Sequence[float]


def assign_peer_groups(
    providers: DataFrame,
    n_clusters: int = 6,
    feature_cols: Sequence[str] = PEER_FEATURES,
    n_init: int = 4,
) -> DataFrame:
    """Return each facility's ``peer_group`` and ``distance`` to the cluster mean; both are null if any feature is null.

    Features are standardized, and the lowest-cost of ``n_init`` converged k-means runs is used. Clusters
    are never empty and are numbered from 0 in order of their minimum ``ccn``. There are fewer than
    ``n_clusters`` only if there are fewer distinct points.
    """
    facilities = ScratchSpace(providers.sparkSession).keep(
        compute_facility_means(providers, feature_cols, pad=False)
    )
    standardized_df = facilities.select(
        "ccn", _standardize_features(facilities, feature_cols).alias("point")
    )
    points = standardized_df.filter(col("point").isNotNull())

    clusters = (
        []
        if points.isEmpty()
        else _build_clusters(
            points, _fit_best_centroids(points, n_clusters, n_init), n_clusters
        )
    )
    squared_distances = _squared_distances([cluster.mean for cluster in clusters])
    return standardized_df.withColumn(
        "peer_group", _nearest_centroid_index([cluster.centre for cluster in clusters])
    ).select(
        "ccn",
        "peer_group",
        sqrt(get(squared_distances, "peer_group")).alias("distance"),
    )


def _standardize_features(facilities: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return an array of feature z-scores, using statistics from the facilities with no null features."""
    feature_stats = (
        facilities.dropna(subset=list(feature_cols))
        .selectExpr(
            *(
                f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
                for name in feature_cols
            )
        )
        .first()
    )
    z_scores = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            feature_cols, feature_stats, strict=True
        )
    ]
    return when(
        expr(" AND ".join(f"{name} IS NOT NULL" for name in feature_cols)),
        array(*z_scores),
    )


def _fit_best_centroids(points: DataFrame, n_clusters: int, n_init: int) -> list[Point]:
    features_df = points.select(array_to_vector("point").alias("features"))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=_NO_LIMIT, tol=_FLOAT_TOLERANCE)
        for seed in range(n_init)
    ]
    models = run_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _build_clusters(
    points: DataFrame, centroids: list[Point], n_clusters: int
) -> list[Row]:
    """Return the ``centre`` and ``mean`` of each non-empty cluster, ordered by minimum ``ccn``.

    If k-means yields too few clusters, the point farthest from its nearest centroid seeds a new one.
    """
    n_features = len(centroids[0])
    while True:
        cluster_stats = (
            points.groupBy(_nearest_centroid_index(centroids).alias("number"))
            .agg(
                F.min("ccn").alias("ccn"),
                array(*(avg(col("point")[i]) for i in range(n_features))).alias("mean"),
            )
            .collect()
        )
        clusters = [
            Row(centre=centroids[row.number], mean=row.mean)
            for row in sorted(cluster_stats, key=lambda row: row.ccn)
        ]
        next_centroids = [cluster.centre for cluster in clusters]
        if len(clusters) < n_clusters:
            min_squared_distance = array_min(_squared_distances(next_centroids))
            farthest_point = (
                points.filter(min_squared_distance > 0)
                .agg(max_by("point", min_squared_distance))
                .first()[0]
            )
            next_centroids += [farthest_point] if farthest_point else []
        if next_centroids == centroids:
            return clusters
        centroids = next_centroids


def _nearest_centroid_index(centroids: Sequence[Point]) -> Column:
    """Return the index of the centroid nearest to ``point``, breaking ties by lowest index."""
    squared_distances = _squared_distances(centroids)
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow(point[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")
