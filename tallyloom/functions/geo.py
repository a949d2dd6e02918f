"""Geospatial helpers based on 3D Cartesian coordinates.

A point is a struct of ``x``, ``y`` and ``z`` in metres. The Euclidean (chord) distance between two points
increases monotonically with their great-circle distance, so a uniform 3D grid supports neighbour search
everywhere, including at the poles and across the antimeridian.
"""

import functools
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def make_xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build an ``(x, y, z)`` struct by calling ``component_fn`` for each axis."""
    return F.struct(*(component_fn(axis).alias(axis) for axis in AXES))


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    return F.sqrt(
        functools.reduce(operator.add, (F.pow(component_fn(axis), 2) for axis in AXES))
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def point(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to a Cartesian point, translated so that all coordinates are non-negative."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
    return make_xyz_struct(lambda axis: (unit_vector[axis] + 1) * EARTH_RADIUS_M)


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def arc_to_chord_column(distance_m: Column) -> Column:
    """Apply the :func:`arc_to_chord` conversion to a column."""
    return (
        2
        * EARTH_RADIUS_M
        * F.sin(F.least(distance_m / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2)))
    )


def chord_to_arc(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.least(chord_length / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(lambda axis: point_a[axis] - point_b[axis])


def cell(location: Column, cell_size: Column | float) -> Column:
    """Return the grid cell that contains a point, for cubic cells with edge length ``cell_size``."""
    return make_xyz_struct(lambda axis: F.floor(location[axis] / cell_size))


def z_order_key(location: Column) -> Column:
    """Return a point's Z-order (Morton) code on an 8 m grid. Points with close codes are usually close in space.

    Parsing the binary digits as octal spreads the bits three apart so that the axes can be interleaved.
    """
    x, y, z = (
        F.conv(F.bin(F.floor(location[axis] / 8)), 8, 10).cast("long") for axis in AXES
    )
    return 4 * x + 2 * y + z


def neighbour_cells(
    location: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return up to eight cells covering all points within ``radius``, which must be at most half of ``cell_size``."""
    bounds = {
        axis: [
            F.floor((location[axis] + delta) / cell_size).alias(axis)
            for delta in (-radius, radius)
        ]
        for axis in AXES
    }
    return F.array_distinct(
        F.array(
            *(
                F.struct(x, y, z)
                for x in bounds["x"]
                for y in bounds["y"]
                for z in bounds["z"]
            )
        )
    )


def bounding_box(location: Column) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    low = make_xyz_struct(lambda axis: F.min(location[axis]))
    high = make_xyz_struct(lambda axis: F.max(location[axis]))
    return F.struct(low.alias("low"), high.alias("high"))


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the distance between any point in ``box_a`` and any point in ``box_b``."""
    return _euclidean_norm(
        lambda axis: F.greatest(
            box_a.low[axis] - box_b.high[axis],
            box_b.low[axis] - box_a.high[axis],
            F.lit(0.0),
        )
    )


def max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return an upper bound on the distance between any point in ``box_a`` and any point in ``box_b``."""
    return _euclidean_norm(
        lambda axis: F.greatest(
            box_a.high[axis] - box_b.low[axis], box_b.high[axis] - box_a.low[axis]
        )
    )
