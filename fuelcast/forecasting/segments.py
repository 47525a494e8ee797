"""Pricing segments: series clustered by price level and frequency of price changes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.history import is_real_pair
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.quantiles import median, with_cumulative_counts
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.scratch import materialize

FEATURES = {"price_level": "u", "change_rate": "v"}

# One centroid per quadrant, which splits the series by whether each feature is above average.
_INITIAL_CENTROIDS = np.array([[-1.0, -1.0], [-1.0, 1.0], [1.0, -1.0], [1.0, 1.0]])
_CELLS_PER_STDDEV = 8
_MAX_CELL_INDEX = 32


def pricing_profiles(pairs: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Compute the median price and change rate per series with at least `min_pairs` real pairs."""
    counts = (
        pairs.where(is_real_pair())
        .groupBy(*SERIES_KEY, F.col("y_price").alias("value"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("x_price") != F.col("y_price")).alias("changes"),
        )
    )
    ranked = with_cumulative_counts(counts, SERIES_KEY).where(F.col("n") >= min_pairs)
    return ranked.groupBy(*SERIES_KEY).agg(
        median().alias("price_level"),
        (F.sum("changes") / F.sum("count")).alias("change_rate"),
    )


def with_segments(profiles: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Add a `segment` from 0 to 3 by running k-means on the standardised features of each fuel.

    Initialising from the quadrants makes the result deterministic and never worse than that split.
    Clustering converges when, for every fuel, the fraction of series closer to another segment's
    centroid than to their own is at most `tolerance`. To minimise passes over the data, each pass
    aggregates the series into a fixed-size grid and runs k-means to convergence on that grid.
    """
    points = _standardise_features(profiles)
    segment = _nearest_centroid(F.lit(_INITIAL_CENTROIDS.tolist()))
    while cells := _aggregate_grid_cells(points, segment):
        next_segment = _nearest_centroid(
            _lookup_fuel_centroids(
                {fuel: _compute_centroids(*grid) for fuel, grid in cells.items()}
            )
        )
        reassignment_rate = F.avg((segment != next_segment).cast("double")).alias(
            "share"
        )
        rates_by_fuel = points.groupBy("fuel_code").agg(reassignment_rate)
        if rates_by_fuel.where(F.col("share") > tolerance).isEmpty():
            break
        segment = _nearest_centroid(
            _lookup_fuel_centroids(
                {fuel: _run_kmeans(*grid) for fuel, grid in cells.items()}
            )
        )
    return points.select(*SERIES_KEY, *FEATURES, segment.alias("segment"))


def _standardise_features(profiles: DataFrame) -> DataFrame:
    profiles = materialize(profiles, "pricing-profiles")
    stats, z_scores = [], {}
    for name, axis in FEATURES.items():
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        stats += [F.avg(name).alias(f"mean_{axis}"), stddev.alias(f"sd_{axis}")]
        z_score = F.try_divide(F.col(name) - F.col(f"mean_{axis}"), f"sd_{axis}")
        z_scores[axis] = F.coalesce(z_score, F.lit(0.0))
    joined = join_lookup(
        profiles, profiles.groupBy("fuel_code").agg(*stats), ["fuel_code"]
    )
    return materialize(
        joined.withColumns(z_scores).select(*profiles.columns, *z_scores), "scores"
    )


def _lookup_fuel_centroids(centroids_by_fuel: dict[int, np.ndarray]) -> Column:
    values = F.lit([centroids.tolist() for centroids in centroids_by_fuel.values()])
    return F.map_from_arrays(F.lit(list(centroids_by_fuel)), values)[F.col("fuel_code")]


def _nearest_centroid(centroids: Column) -> Column:
    distances = F.transform(
        centroids, lambda c: F.hypot(F.col("u") - c[0], F.col("v") - c[1])
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _aggregate_grid_cells(
    points: DataFrame, segment: Column
) -> dict[int, tuple[np.ndarray, ...]]:
    """Collect each non-empty cell's segment, count and mean by fuel. Edge cells are unbounded."""
    max_index = F.lit(_MAX_CELL_INDEX)
    indices = [F.ceil(F.col(axis) * _CELLS_PER_STDDEV) for axis in FEATURES.values()]
    cell = F.array(
        *[F.greatest(-max_index, F.least(max_index, index)) for index in indices]
    )
    cells = (
        points.groupBy("fuel_code", segment.alias("segment"), cell.alias("cell"))
        .agg(F.count("*").alias("series"), F.avg("u").alias("u"), F.avg("v").alias("v"))
        .drop("cell")
    )
    matrix = np.array(sorted(cells.collect())).reshape(-1, len(cells.columns))
    by_fuel = {
        int(fuel): matrix[matrix[:, 0] == fuel] for fuel in np.unique(matrix[:, 0])
    }
    return {
        fuel: (rows[:, 1], rows[:, 2], rows[:, 3:]) for fuel, rows in by_fuel.items()
    }


def _compute_centroids(
    segments: np.ndarray, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each segment. Empty segments get a centroid at infinity."""
    centroids = np.full_like(_INITIAL_CENTROIDS, np.inf)
    for segment_id in np.unique(segments):
        mask = segments == segment_id
        centroids[int(segment_id)] = np.average(
            points[mask], axis=0, weights=weights[mask]
        )
    return centroids


def _run_kmeans(
    segments: np.ndarray, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the grid cells until convergence and return the centroids."""
    while True:
        centroids = _compute_centroids(segments, weights, points)
        nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        if (nearest == segments).all():
            return centroids
        segments = nearest
