"""Geospatial helpers: coordinate validation, grid cells and spherical distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}
LOCATION_COLUMNS = ("latitude", "longitude")
CELLS_PER_DEGREE = 200
CELL_COLUMNS = ("cell_y", "cell_x")


def is_valid_coordinate(column_name: str) -> Column:
    """Check whether ``latitude`` or ``longitude`` is in range. Return false for NaN and null for null."""
    limit = COORDINATE_LIMITS[column_name]
    return F.col(column_name).between(-limit, limit)


def has_valid_coordinates() -> Column:
    return is_valid_coordinate("latitude") & is_valid_coordinate("longitude")


def get_grid_cell(cells_per_degree: float = CELLS_PER_DEGREE) -> list[Column]:
    """Return ``cell_y`` and ``cell_x`` for a row's coordinates. The default cell is about 550 metres high."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def encode_cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Encode a cell as a single bigint that sorts by ``cell_y``, then ``cell_x``."""
    return F.shiftleft(cell_y.cast("bigint"), 32) + cell_x


def explode_cell_offsets(offsets: list[tuple[int, int]]) -> Column:
    """Explode each row into one row per cell offset, with columns ``dy`` and ``dx``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                for dy, dx in offsets
            )
        )
    )


def explode_neighbourhood() -> Column:
    """Explode each row into the offsets of its own cell and its eight neighbours."""
    return explode_cell_offsets([(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])


def get_offset_cell() -> list[Column]:
    """Return ``cell_y`` and ``cell_x`` shifted by the row's ``dy`` and ``dx`` offsets."""
    return [
        (F.col("cell_y") + F.col("dy")).alias("cell_y"),
        (F.col("cell_x") + F.col("dx")).alias("cell_x"),
    ]


def is_own_cell() -> Column:
    return (F.col("dy") == 0) & (F.col("dx") == 0)


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding special cases at the poles and antimeridian."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_METRES * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_METRES * F.sin(latitude),
    }


def arc_to_chord_metres(great_circle_metres: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between two ``to_cartesian`` points."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(great_circle_metres / (2 * EARTH_RADIUS_METRES))
    )
