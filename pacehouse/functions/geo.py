"""Geospatial expressions. A point is identified by the prefix of its coordinate columns: ``start`` or ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def has_valid_coordinates(prefix: str) -> Column:
    """Check that coordinates are in range and not (0, 0), which devices report before a GPS fix. Null if missing."""
    lat, lon = _coordinates(prefix)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def grid_cell(prefix: str, cells_per_degree: Column | int) -> tuple[Column, Column]:
    """Return the grid indices ``cell_lat`` and ``cell_lon`` for a point with valid coordinates."""
    lat, lon = _coordinates(prefix)
    return (
        F.floor(lat * cells_per_degree).try_cast("int").alias("cell_lat"),
        F.floor(lon * cells_per_degree).try_cast("int").alias("cell_lon"),
    )


def haversine_metres(from_prefix: str, to_prefix: str) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat1, lon1 = map(F.radians, _coordinates(from_prefix))
    lat2, lon2 = map(F.radians, _coordinates(to_prefix))
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def _coordinates(prefix: str) -> tuple[Column, Column]:
    return F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude")
