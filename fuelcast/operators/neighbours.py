"""Exact radius and nearest-neighbour searches that avoid a cross join, even in dense areas.

Space is divided into a grid of cubes twice as wide as the search radius, so each probe (query
point) checks eight cubes. Dense cubes are recursively subdivided into *cells*, each summarised by
its bounding box. A cell entirely within the radius is returned as one row, a cell outside it is
pruned, and only the rest are expanded. Sites are compared individually only in sparse areas.
"""

import itertools
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.geo import cartesian_km, chord_km, distance_km
from fuelcast.operators.joins import join_lookup
from fuelcast.sources.scratch import materialize

MIN_RADIUS_KM = 0.02
MAX_RADIUS_KM = 5000.0

_AXES = "xyz"
_SITES_PER_CUBE = 256
_SITES_PER_CELL = 32
_MAX_DEPTH = 14
_TOLERANCE_KM = 1e-9
_PATCH_BITS = 21


@dataclass(frozen=True)
class _IndexLevel:
    """The leaf sites and child cells of the cubes at one index depth, keyed by `parent`."""

    sites: DataFrame
    cells: DataFrame | None


class SiteIndex:
    """A hierarchical spatial index for fixed-radius searches.

    `sites` has one row per `layer`, `lat` and `lon`, with a `weight`, a `value` and any other
    columns. Probes also have a `layer`, `lat` and `lon`, and only match sites in the same layer.
    """

    def __init__(self, sites: DataFrame, radius_km: float):
        if not MIN_RADIUS_KM <= radius_km <= MAX_RADIUS_KM:
            raise ValueError(
                f"The radius must be from {MIN_RADIUS_KM} to {MAX_RADIUS_KM} km"
            )
        self._radius_km = radius_km
        self._chord_km = chord_km(radius_km)
        self._levels = self._build(sites)

    def patch(self) -> Column:
        """Return a grid id for `lat` and `lon`. Points sharing an id are at most a radius apart."""
        point = cartesian_km(F.col("lat"), F.col("lon"))
        indices = [F.floor(self._scaled(point[axis], depth=1)) for axis in _AXES]
        return reduce(lambda packed, index: packed * 2**_PATCH_BITS + index, indices)

    def within(self, probes: DataFrame) -> DataFrame:
        """Return rows that cover every site within the radius exactly once per probe.

        Each row represents one or more sites in a `near_patch`, with their total `near_weight`.
        """
        matches = []
        frontier = self._enter(probes)
        for level in self._levels:
            matches.append(self._sites_in_reach(frontier, level))
            if level.cells is not None:
                cells = materialize(
                    self._cells_in_reach(frontier, level), "cells-in-reach"
                )
                is_covered = F.col("far") <= self._chord_km - _TOLERANCE_KM
                matches.append(cells.where(is_covered))
                frontier = self._open(cells.where(~is_covered), probes)
        parts = [
            df.select(*probes.columns, "near_patch", "near_weight") for df in matches
        ]
        return reduce(DataFrame.unionByName, parts)

    def nearest_below(self, probes: DataFrame, limit_col: str) -> DataFrame:
        """Return candidate sites within the radius whose `value` is below the probe's `limit_col`.

        Candidates have `site` and `distance_km` columns, and include the nearest site and all ties.
        """
        matches = []
        frontier = self._enter(probes)
        for level in self._levels:
            sites = self._sites_in_reach(frontier, level).where(
                F.col("site.value") < F.col(limit_col)
            )
            matches.append(sites.select(*probes.columns, "site", "distance_km"))
            if level.cells is not None:
                # Each of these cells has a match, so the smallest `far` bounds the search distance.
                cells = self._cells_in_reach(frontier, level).where(
                    F.col("lowest") < F.col(limit_col)
                )
                upper_bound = (
                    F.min("far").over(Window.partitionBy(*probes.columns))
                    + _TOLERANCE_KM
                )
                bounded = cells.withColumn("reach", F.least("reach", upper_bound))
                candidates = bounded.where(F.col("near") <= F.col("reach"))
                frontier = materialize(
                    self._open(candidates, probes), "contending-cells"
                )
        return reduce(DataFrame.unionByName, matches)

    def _build(self, sites: DataFrame) -> list[_IndexLevel]:
        members = self._located(sites).select(
            "layer",
            *_AXES,
            F.struct(*sites.columns).alias("site"),
            self.patch().alias("near_patch"),
            self._cube(depth=0).alias("parent"),
        )
        levels = []
        for depth in range(1, _MAX_DEPTH + 1):
            max_sites = _SITES_PER_CUBE if depth == 1 else _SITES_PER_CELL
            dense_cubes = (
                members.groupBy("parent").count().where(F.col("count") > max_sites)
            )
            if dense_cubes.isEmpty():
                break
            with_counts = materialize(
                join_lookup(members, dense_cubes, ["parent"], "left"), "counted-sites"
            )
            is_dense = F.col("count").isNotNull()
            subdivided = with_counts.where(is_dense).withColumn(
                "cell", self._cube(depth)
            )
            levels.append(
                _IndexLevel(
                    _select_leaves(with_counts.where(~is_dense)),
                    _aggregate_cells(subdivided),
                )
            )
            members = subdivided.withColumn("parent", F.col("cell")).drop(
                "count", "cell"
            )
        return [*levels, _IndexLevel(_select_leaves(members), None)]

    def _scaled(self, coordinate: Column, depth: int) -> Column:
        """Scale a coordinate to cube widths. Each level splits a cube in four along every axis."""
        return coordinate / (2 * (self._chord_km + _TOLERANCE_KM)) * 4**depth

    def _cube(self, depth: int) -> Column:
        indices = [F.floor(self._scaled(F.col(axis), depth)) for axis in _AXES]
        return F.array(F.col("layer").cast("bigint"), *indices)

    @staticmethod
    def _located(df: DataFrame) -> DataFrame:
        return df.withColumns(cartesian_km(F.col("lat"), F.col("lon")))

    def _enter(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and surrounding cube, with the chord radius as `reach`."""
        corners = F.lit(
            [list(corner) for corner in itertools.product((0, 1), repeat=len(_AXES))]
        )
        indices = [
            F.floor(self._scaled(F.col(axis), depth=0) - 0.5)
            + F.col("corner")[position]
            for position, axis in enumerate(_AXES)
        ]
        parent = F.array(F.col("layer").cast("bigint"), *indices)
        probe_corners = self._located(probes).withColumn("corner", F.explode(corners))
        search_radius = F.lit(self._chord_km + _TOLERANCE_KM)
        return probe_corners.withColumns(
            {"parent": parent, "reach": search_radius}
        ).drop("corner")

    @staticmethod
    def _open(cells: DataFrame, probes: DataFrame) -> DataFrame:
        return cells.select(
            *probes.columns, *_AXES, "reach", F.col("cell").alias("parent")
        )

    def _sites_in_reach(self, frontier: DataFrame, level: _IndexLevel) -> DataFrame:
        chord_distance = _euclidean_norm(
            [F.col(axis) - F.col(f"site_{axis}") for axis in _AXES]
        )
        distance = distance_km(
            F.col("lat"), F.col("lon"), F.col("site.lat"), F.col("site.lon")
        )
        # Chord distance is cheap to compute; only boundary cases need the great-circle check.
        in_range = (chord_distance <= F.col("reach")) & (
            (chord_distance <= self._chord_km - _TOLERANCE_KM)
            | (distance <= self._radius_km)
        )
        candidates = join_lookup(frontier, level.sites, ["parent"])
        return candidates.where(in_range).withColumn("distance_km", distance)

    def _cells_in_reach(self, frontier: DataFrame, level: _IndexLevel) -> DataFrame:
        below_min = [F.col(f"min_{axis}") - F.col(axis) for axis in _AXES]
        above_max = [F.col(axis) - F.col(f"max_{axis}") for axis in _AXES]
        min_dist = _euclidean_norm(
            [
                F.greatest(low, high, F.lit(0.0))
                for low, high in zip(below_min, above_max)
            ]
        )
        max_dist = _euclidean_norm(
            [F.greatest(-low, -high) for low, high in zip(below_min, above_max)]
        )
        candidates = join_lookup(frontier, level.cells, ["parent"]).withColumns(
            {"near": min_dist, "far": max_dist}
        )
        bbox_cols = [f"{bound}_{axis}" for bound in ("min", "max") for axis in _AXES]
        return candidates.where(F.col("near") <= F.col("reach")).drop(
            "parent", *bbox_cols
        )


def _aggregate_cells(members: DataFrame) -> DataFrame:
    return members.groupBy("parent", "cell", "near_patch").agg(
        F.sum("site.weight").alias("near_weight"),
        F.min("site.value").alias("lowest"),
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
    )


def _select_leaves(members: DataFrame) -> DataFrame:
    return members.select(
        "parent",
        "site",
        "near_patch",
        F.col("site.weight").alias("near_weight"),
        *[F.col(axis).alias(f"site_{axis}") for axis in _AXES],
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(
        reduce(operator.add, [component * component for component in components])
    )
