"""Geospatial expressions: coordinate validation, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000

# An implied speed above this limit (252 km/h) between two positions indicates a tracker error.
MAX_METRES_PER_SECOND = 70

CELL_COLUMNS = ("cell_y", "cell_x")


def has_valid_location() -> Column:
    """Return whether the coordinates are in range and not (0, 0), which trackers report without a GPS fix."""
    in_range = "abs(latitude) <= 90 AND abs(longitude) <= 180"
    return expr(f"{in_range} AND (latitude != 0 OR longitude != 0)")


def grid_index(degrees_col: str, cells_per_degree: int) -> Column:
    return expr(f"try_cast(floor(`{degrees_col}` * {cells_per_degree}) AS INT)")


def cell_columns() -> dict[str, Column]:
    """Return the row's grid cell columns. Each cell is 0.01 degrees (about a kilometre) per side."""
    return {
        "cell_y": grid_index("latitude", 100),
        "cell_x": grid_index("longitude", 100),
    }


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two positions in degrees, or null if any input is null."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
