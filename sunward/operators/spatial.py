"""Spatial joins based on great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from sunward.functions.geo import cartesian_km, great_circle_km, is_valid_position
from sunward.operators.joins import broadcast_if_small

_AXES = ("_x", "_y", "_z")


def join_within_distance(
    points: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every centre at most `radius_km` away and add a `distance_km` column.

    Both inputs must have `latitude` and `longitude`, which are dropped from the result. Rows with invalid
    coordinates are excluded. The join key is a cell in a 3D grid with cell size `radius_km`. Each centre
    is replicated to its own and all adjacent cells, so a point only needs to match on its own cell.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    coordinates = dict(zip(_AXES, cartesian_km(latitude, longitude)))

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / radius_km)

    centre_cells = centres.where(is_valid_position(latitude, longitude))
    for axis, coordinate in coordinates.items():
        centre_cells = centre_cells.withColumn(
            axis,
            explode(
                sequence(to_cell_index(coordinate) - 1, to_cell_index(coordinate) + 1)
            ),
        )
    centre_cells = centre_cells.withColumnsRenamed(
        {"latitude": "_centre_latitude", "longitude": "_centre_longitude"}
    )

    distance = great_circle_km(
        col("_centre_latitude"), col("_centre_longitude"), latitude, longitude
    )
    return (
        points.where(is_valid_position(latitude, longitude))
        .withColumns(
            {
                axis: to_cell_index(coordinate)
                for axis, coordinate in coordinates.items()
            }
        )
        .join(broadcast_if_small(centre_cells), list(_AXES))
        .withColumn("distance_km", distance)
        .where(col("distance_km") <= radius_km)
        .drop(*_AXES, "latitude", "longitude", "_centre_latitude", "_centre_longitude")
    )
