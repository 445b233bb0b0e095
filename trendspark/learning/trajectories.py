"""Cluster runs by the shape of their recent Rt curve, so that a few centroids summarize thousands of curves."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.operators.estimates import median_curves
from trendspark.operators.ordering import global_ntile
from trendspark.vocabulary import RUN_KEY


def recent_curves(runs: DataFrame, summaries: DataFrame, days: int) -> DataFrame:
    """Return ``curve`` and ``mean_rt`` for runs with a median on each of the ``days`` before their report date."""
    age = F.datediff("report_date", "reference_date")
    points = [
        F.max(F.when(age == day, F.col("rt_median"))) for day in range(days, 0, -1)
    ]
    curves = (
        median_curves(runs, summaries)
        .filter(age.between(1, days))
        .groupBy(*RUN_KEY)
        .agg(
            F.array(*points).alias("curve"),
            F.avg("rt_median").alias("mean_rt"),
            F.count("*").alias("n_days"),
        )
    )
    return curves.filter(F.col("n_days") == days).drop("n_days")


def cluster_trajectories(
    runs: DataFrame,
    summaries: DataFrame,
    n_clusters: int = 4,
    days: int = 14,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each complete curve a ``cluster`` by k-means, and compute its ``distance`` from the centroid.

    Clusters are initialized as equal-sized groups by mean Rt. This needs no seed and numbers the clusters roughly
    from lowest to highest. Iteration stops once the fraction of curves to be reassigned is at most ``tolerance``.
    """
    curves = materialize(recent_curves(runs, summaries, days))
    assignments = materialize(global_ntile(curves, "mean_rt", n_clusters, "cluster"))
    centroids, _ = _compute_centroids(assignments, days, moved=F.lit(False))

    # Every reassignment lowers the sum of squared distances, so no assignment recurs and the loop terminates.
    while True:
        nearest = _nearest_cluster(centroids)
        proposed = assignments.withColumns(
            {"cluster": nearest, "earlier": F.col("cluster")}
        )
        next_centroids, moved_fraction = _compute_centroids(
            proposed, days, moved=F.col("cluster") != F.col("earlier")
        )
        if moved_fraction <= tolerance:
            break
        assignments = curves.withColumn("cluster", nearest)
        centroids = next_centroids

    centroid = F.map_from_entries(centroids)[F.col("cluster")]
    return assignments.select(
        *RUN_KEY,
        "mean_rt",
        "cluster",
        F.sqrt(_squared_distance(centroid)).alias("distance")
    )


def _compute_centroids(
    assignments: DataFrame, days: int, moved: Column
) -> tuple[Column, float]:
    """Return the centroid of each non-empty cluster, and the fraction of curves for which ``moved`` is true.

    The centroids are encoded as a single literal, so that every iteration reuses the same generated code.
    """
    mean_curve = F.array(*[F.avg(F.col("curve")[day]) for day in range(days)]).alias(
        "centre"
    )
    counts = [F.count("*").alias("n_curves"), F.count_if(moved).alias("n_moved")]
    clusters = assignments.groupBy("cluster").agg(mean_curve, *counts).collect()
    clusters_json = F.lit(json.dumps([cluster.asDict() for cluster in clusters]))
    n_curves = sum(cluster.n_curves for cluster in clusters)
    n_moved = sum(cluster.n_moved for cluster in clusters)
    return F.from_json(
        clusters_json, "array<struct<cluster int, centre array<double>>>"
    ), n_moved / max(n_curves, 1)


def _nearest_cluster(centroids: Column) -> Column:
    def build_candidate(entry: Column) -> Column:
        return F.struct(
            _squared_distance(entry["centre"]).alias("distance"),
            entry["cluster"].alias("cluster"),
        )

    return F.array_min(F.transform(centroids, build_candidate))["cluster"]


def _squared_distance(centroid: Column) -> Column:
    diffs = F.zip_with("curve", centroid, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
