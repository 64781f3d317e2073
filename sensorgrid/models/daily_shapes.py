"""Cluster sensors by the shape of their daily profile, regardless of magnitude."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import hour_of_day
from sensorgrid.runtime import materialize, resolve_output_folder, store
from sensorgrid.settings import DEFAULTS, FillSettings
from sensorgrid.sources.inputs import read_observed

_HOURS = 24
_CENTRE = f"array({', '.join(f'avg(shape[{hour}])' for hour in range(_HOURS))})"
_KMEANS_INIT_ITERATIONS = 50
_MISPLACED_SHARE, _NEARER_BY = 0.01, 1e-7
_SEEDS = range(10)


def compute_daily_shapes(slots: DataFrame, zone: str) -> DataFrame:
    """Compute hourly medians, normalized by their mean, for each sensor with all 24 hours and a positive mean."""
    hourly_medians = slots.groupBy(
        "sensor", *aliased_columns(hour=hour_of_day("ts", zone))
    ).agg(*aliased_columns(median="median(observed)"))
    profiles = hourly_medians.groupBy("sensor").agg(
        *aliased_columns(
            medians="sort_array(collect_list(struct(hour, median))).median"
        )
    )
    with_level = profiles.select(
        "*",
        *aliased_columns(
            level=f"aggregate(medians, 0D, (total, median) -> total + median) / {_HOURS}"
        ),
    )
    valid_profiles = with_level.where(f"size(medians) = {_HOURS} AND level > 0")
    return valid_profiles.select(
        "sensor", *aliased_columns(shape="transform(medians, median -> median / level)")
    )


def _distance(centre: str) -> str:
    squared_diffs = f"zip_with(shape, {centre}, (a, b) -> (a - b) * (a - b))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _refine_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame | None:
    """Reassign sensors to the nearest centroid until at most 1% would move. Return None if a cluster is empty."""
    while True:
        centroids = (
            assignments.groupBy("cluster")
            .agg(*aliased_columns(centre=_CENTRE))
            .orderBy("cluster")
            .collect()
        )
        if len(centroids) < num_clusters:
            return None
        literals = (
            f"array({', '.join(f'{value!r}D' for value in row.centre)})"
            for row in centroids
        )
        with_distances = assignments.select(
            "*",
            *aliased_columns(distances=f"array({', '.join(map(_distance, literals))})"),
        )
        misassigned_fraction = (
            f"avg(int(distances[cluster] > array_min(distances) + {_NEARER_BY}D))"
        )
        if (
            with_distances.selectExpr(misassigned_fraction).first()[0]
            <= _MISPLACED_SHARE
        ):
            return assignments
        nearest_cluster = "int(array_position(distances, array_min(distances))) - 1"
        assignments = materialize(
            with_distances.select(
                "sensor", "shape", *aliased_columns(cluster=nearest_cluster)
            ),
            "members",
        )


def _assign_clusters(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column, initializing with k-means and retrying with a new seed if a cluster ends up empty."""
    if shapes.select("shape").distinct().count() <= num_clusters:
        return shapes.selectExpr("*", "shape AS cluster")
    features_df = shapes.withColumn("features", array_to_vector(shapes["shape"]))
    for seed in _SEEDS:
        model = KMeans(
            predictionCol="cluster",
            k=num_clusters,
            maxIter=_KMEANS_INIT_ITERATIONS,
            tol=0.0,
            seed=seed,
        ).fit(features_df)
        if (
            assignments := _refine_clusters(model.transform(features_df), num_clusters)
        ) is not None:
            return assignments
    raise RuntimeError(f"the shapes are too alike to form {num_clusters} clusters")


def daily_shape_clusters(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    metric: str = "pm2_5",
    clusters: int = 4,
    settings: FillSettings = DEFAULTS,
) -> DataFrame:
    """Cluster sensors by their daily profile to find similar sites across cities.

    At least 99% of the sensors are assigned to their nearest centroid.
    A cluster's ID is its lowest sensor ID. The centroids are written to ``<output>/centres``.
    """
    shapes = compute_daily_shapes(
        read_observed(spark, tables, metric, settings), settings.zone
    )
    assignments = _assign_clusters(materialize(shapes, "shapes"), clusters)
    centroids = assignments.groupBy("cluster").agg(
        *aliased_columns(cluster_id="min(sensor)", sensors="count(*)", centre=_CENTRE)
    )
    centroids = materialize(centroids, "centres")
    store(centroids.drop("cluster"), f"{resolve_output_folder(spark, output)}/centres")
    distance = aliased_columns(distance=_distance("centre"))
    return assignments.join(centroids, "cluster").select(
        "sensor", "shape", "cluster_id", *distance
    )
