"""Geospatial functions on a spherical Earth. Coordinates are in degrees, distances in km."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A map viewport with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, lat: Column, lon: Column) -> Column:
        """Check whether a point is inside the box; false if a coordinate is null or NaN."""
        inside = lon.between(self.west, self.east) & lat.between(self.south, self.north)
        return F.coalesce(inside, F.lit(False))


WORLD_BOUNDS = BoundingBox(west=-180, east=180, south=-90, north=90)


def is_valid_location(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which registries use for unknown."""
    return WORLD_BOUNDS.contains(lat, lon) & ((lat != 0) | (lon != 0))


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(other_lat - lat) / 2)
    lon_term = F.sin(F.radians(other_lon - lon) / 2)
    haversine = (
        lat_term**2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z`, avoiding edge cases at the poles and date line."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def tile_x(lon: Column, zoom: int) -> Column:
    """Return the Web Mercator tile x index for a longitude."""
    return F.floor((lon + 180) / 360 * 2**zoom).cast("int")


def tile_y(lat: Column, zoom: int) -> Column:
    """Return the Web Mercator tile y index for a latitude."""
    return F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * 2**zoom).cast(
        "int"
    )
