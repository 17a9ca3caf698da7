"""Geospatial sales analytics: grid aggregation for heat maps and k-means trading areas."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowtide.functions.measures import line_totals
from rowtide.workspace import materialize

Point = tuple[float, float]

# K-means has converged once every centroid is within this many degrees of its cluster's mean.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 200
_SEED_TRIALS = 8
_SEED_ITERATIONS = 25


def filter_valid_coordinates(lines: DataFrame) -> DataFrame:
    """Keep lines with in-range coordinates, excluding the placeholder (0, 0)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return lines.filter(in_range & ((latitude != 0) | (longitude != 0)))


def aggregate_by_grid_cell(lines: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute line totals and mean coordinates per grid cell."""
    return (
        filter_valid_coordinates(lines)
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(
            *line_totals(),
            (F.sum("latitude").cast("double") / F.count("*")).alias("mean_latitude"),
            (F.sum("longitude").cast("double") / F.count("*")).alias("mean_longitude"),
        )
    )


def cluster_trading_areas(lines: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Group sale locations into ``count`` clusters, or one per location if there are fewer.

    Runs Lloyd's algorithm on the distinct locations, weighted by line count. To converge in few
    iterations, it is initialised by clustering a one-degree grid, which has at most 181 x 361
    cells regardless of data size. Sums use exact decimals, so results are deterministic.
    """
    locations = (
        filter_valid_coordinates(lines)
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("lines"))
    )
    locations = materialize(locations, "places")
    cells = _summarise_locations(
        locations, F.floor("latitude"), F.floor("longitude")
    ).collect()
    centroids = _init_centroids(cells, count, seed) if cells else [(0.0, 0.0)]
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_clusters(locations, centroids)
        new_centroids = _update_centroids(clusters.collect(), centroids, count)
        if not new_centroids:
            return clusters.select(
                "cluster_no",
                "centre_latitude",
                "centre_longitude",
                "lines",
                "squared_error",
            )
        centroids = new_centroids
    raise RuntimeError(f"the centres did not settle in {_MAX_ITERATIONS} passes")


def _summarise_locations(
    locations: DataFrame, *group_cols: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the line count and weighted mean coordinates for each group of locations."""
    line_count = F.sum("lines")

    def weighted_mean(coord_col: str) -> Column:
        weighted = F.col(coord_col).cast("decimal(13,10)") * F.col("lines")
        return (F.sum(weighted).cast("double") / line_count).alias(coord_col)

    return locations.groupBy(*group_cols).agg(
        line_count.alias("lines"),
        weighted_mean("latitude"),
        weighted_mean("longitude"),
        *extra,
    )


def _assign_clusters(locations: DataFrame, centroids: list[Point]) -> DataFrame:
    """Assign each location to its nearest centroid and return one row per non-empty cluster.

    Each row includes the line count, mean coordinates, squared error and farthest location.
    """
    latitude = F.col("latitude").cast("double")
    longitude = F.col("longitude").cast("double")
    centroids_sql = ", ".join(f"array({lat!r}D, {lon!r}D)" for lat, lon in centroids)
    candidates = F.transform(
        F.expr(f"array({centroids_sql})"),
        lambda centroid, index: F.struct(
            (
                (F.col("north") - centroid[0]) ** 2 + (F.col("east") - centroid[1]) ** 2
            ).alias("error"),
            (index + 1).alias("cluster_no"),
            centroid[0].alias("centre_latitude"),
            centroid[1].alias("centre_longitude"),
        ),
    )
    assignments = locations.withColumns({"north": latitude, "east": longitude}).select(
        "*", F.inline(F.array(F.array_min(candidates)))
    )
    weighted_error = (F.col("error") * F.col("lines")).cast("decimal(38,18)")
    return _summarise_locations(
        assignments,
        "cluster_no",
        "centre_latitude",
        "centre_longitude",
        extra=[
            F.sum(weighted_error).cast("double").alias("squared_error"),
            F.count("*").alias("places"),
            F.max(F.struct("error", "north", "east")).alias("farthest"),
        ],
    )


def _update_centroids(
    clusters: list[Row], centroids: list[Point], count: int
) -> list[Point]:
    """Return the updated centroids in ascending order, or an empty list on convergence.

    Missing or empty clusters are reseeded from the locations farthest from their centroids.
    """
    means = [(cluster.latitude, cluster.longitude) for cluster in clusters]
    outliers = sorted(
        (cluster.farthest for cluster in clusters if cluster.places > 1), reverse=True
    )
    reseeded = [
        (location.north, location.east)
        for location in outliers[: count - len(clusters)]
    ]
    previous = [centroids[cluster.cluster_no - 1] for cluster in clusters]
    has_moved = any(
        distance > _TOLERANCE for distance in map(math.dist, means, previous)
    )
    return (
        sorted(means + reseeded)
        if has_moved or reseeded or len(clusters) < len(centroids)
        else []
    )


def _init_centroids(cells: list[Row], count: int, seed: int) -> list[Point]:
    """Return the centroids from the best of several weighted k-means++ runs on the grid cells."""
    cell_array = np.array(
        sorted((cell.latitude, cell.longitude, cell.lines) for cell in cells)
    )
    points = cell_array[:, :2]
    weights = cell_array[:, 2]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < min(count, len(points)):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_SEED_ITERATIONS):
            membership = (
                np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            membership = membership[membership.any(axis=1)]
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        return centroids

    trials = [run_kmeans() for _ in range(_SEED_TRIALS)]
    best = min(
        trials, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return sorted(map(tuple, best.tolist()))
