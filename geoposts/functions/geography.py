"""Distances on the globe and tiles of the standard web map, as column expressions."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# The web map is a square that ends at this latitude.
MAP_EDGE = 85.0511


def located() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees, also across the 180° meridian."""
    across = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    along = F.sin(F.radians(lon_b - lon_a) / 2) ** 2 * F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across + along)))


def map_tile(zoom: int) -> tuple[Column, Column]:
    """Column and row of the web-map tile that holds ``latitude, longitude``."""
    side = 2**zoom
    latitude = F.radians(F.greatest(F.lit(-MAP_EDGE), F.least(F.lit(MAP_EDGE), F.col("latitude"))))
    x = (F.col("longitude") + 180) / 360 * side
    y = (1 - F.asinh(F.tan(latitude)) / pi) / 2 * side
    return tuple(F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor(c))).cast("int") for c in (x, y))
