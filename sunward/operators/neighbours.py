"""Exact k-nearest-neighbour search for low-dimensional points."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    get,
    lit,
    percentile_approx,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from sunward.operators.joins import skew_join
from sunward.operators.ranking import top_per_group
from sunward.session import ship_package, get_shuffle_partitions
from sunward.sources.scratch import (
    IterationCheckpointer,
    materialize_with_aggregates,
    compute_aggregates,
)

_MAX_DISTANCES_PER_BATCH = 1 << 20
_QUANTILES = [step / 4 for step in range(1, 4)]


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = 128
) -> DataFrame:
    """Return (id, neighbour, distance) for the `k` nearest neighbours of each (id, vector) point, excluding itself.

    The space is recursively partitioned into cells of at most `cell_size` points. Searching a point's own cell
    gives an upper bound on the distance to its neighbours, and every cell within that radius is then
    searched. The partitioning therefore affects only load balancing, never the result.
    """
    ship_package(points.sparkSession)
    # Points with identical vectors share one search, and at most k + 1 of them are needed as candidates.
    num_candidates = k + 1
    indexed_points, splits_by_level = _partition_into_cells(
        top_per_group(points, ["vector"], ["id"], num_candidates),
        max(cell_size, num_candidates),
    )

    def compute_search_radii(cell_points: pd.DataFrame) -> pd.DataFrame:
        queries = cell_points[cell_points["position"] == 1]
        _, distances = _find_k_nearest(
            _to_matrix(queries["vector"]),
            _to_matrix(cell_points["vector"]),
            num_candidates,
        )
        radii = (
            distances.max(axis=1)
            if len(cell_points) >= num_candidates
            else queries["reach"]
        )
        return pd.DataFrame(
            {"vector": queries["vector"], "radius": radii * (1 + 1e-9), "cell": ""}
        )

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cell_points.empty:
            return pd.DataFrame()
        indices, distances = _find_k_nearest(
            _to_matrix(queries["origin"]),
            _to_matrix(cell_points["place"]),
            num_candidates,
        )
        query_vectors = queries["origin"].to_numpy().repeat(indices.shape[1])
        neighbour_ids = cell_points["host"].to_numpy()[indices.ravel()]
        return pd.DataFrame(
            {
                "vector": query_vectors,
                "neighbour": neighbour_ids,
                "distance": distances.ravel(),
            }
        )

    num_partitions = get_shuffle_partitions(points.sparkSession)
    by_cell = indexed_points.repartition(num_partitions, "cell").groupBy("cell")
    query_df = by_cell.applyInPandas(
        compute_search_radii, "vector array<double>, radius double, cell string"
    )
    for splits in splits_by_level:
        query_df = _assign_child_cells(query_df, splits, col("radius")).select(
            *query_df.columns
        )
    query_df = (
        query_df.select("cell", "vector")
        .toDF("visited", "origin")
        .repartition(num_partitions, "visited")
    )
    reference_df = (
        indexed_points.select("cell", "id", "vector")
        .toDF("home", "host", "place")
        .repartition(num_partitions, "home")
    )
    candidates = (
        query_df.groupBy("visited")
        .cogroup(reference_df.groupBy("home"))
        .applyInPandas(
            search_cell,
            f"vector array<double>, neighbour {dict(points.dtypes)['id']}, distance double",
        )
    )
    nearest = top_per_group(
        candidates, ["vector"], ["distance", "neighbour"], num_candidates
    ).drop("position")
    neighbours = skew_join(points, nearest, "vector").where(
        col("id") != col("neighbour")
    )
    return top_per_group(neighbours, ["id"], ["distance", "neighbour"], k).select(
        "id", "neighbour", "distance"
    )


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a `cell` and return the points along with the splits for each level.

    A point's `reach` is a radius guaranteed to contain more than `cell_size` points.
    """
    checkpointer = IterationCheckpointer()
    splits_by_level = []
    points = checkpointer.store(
        points.withColumns({"cell": lit(""), "reach": lit(math.inf)})
    )
    num_dimensions = compute_aggregates(points, n=F.max(size("vector")))["n"]
    while num_dimensions:
        splits, stats = materialize_with_aggregates(
            _compute_splits(points, num_dimensions, cell_size), cells=count("*")
        )
        if not stats["cells"]:
            break
        splits_by_level.append(splits)
        reassigned = _assign_child_cells(points, splits, lit(0.0)).withColumn(
            "reach", coalesce("diameter", "reach")
        )
        points = checkpointer.store(reassigned.select(*points.columns))
    return points, splits_by_level


def _compute_splits(
    points: DataFrame, num_dimensions: int, cell_size: int
) -> DataFrame:
    """Return (cell, axis, cuts, diameter) rows that split each oversized cell at the quartiles of its widest axis."""

    def compute_axis_stats(axis: int) -> Column:
        value = col("vector")[axis]
        # Splitting at the maximum separates nothing, so drop it and fall back to the minimum if no threshold remains.
        thresholds = array_remove(
            array_distinct(percentile_approx(value, _QUANTILES, 100)), F.max(value)
        )
        thresholds = when(size(thresholds) > 0, thresholds).otherwise(
            array(F.min(value))
        )
        return struct(
            (F.max(value) - F.min(value)).alias("width"),
            lit(axis).alias("axis"),
            thresholds.alias("cuts"),
        )

    cell_stats = points.groupBy("cell").agg(
        count("*").alias("n"),
        array(*map(compute_axis_stats, range(num_dimensions))).alias("axes"),
    )
    diameter = sqrt(
        sum(col("axes")[axis]["width"] ** 2 for axis in range(num_dimensions))
    )
    oversized_cells = cell_stats.where(col("n") > cell_size).withColumn(
        "widest", array_max("axes")
    )
    return oversized_cells.select(
        "cell", "widest.axis", "widest.cuts", diameter.alias("diameter")
    )


def _assign_child_cells(df: DataFrame, splits: DataFrame, radius: Column) -> DataFrame:
    """Explode each row into the child cells within `radius` of its `vector`. Rows in unsplit cells keep their `cell`."""

    def get_child_index(value: Column) -> Column:
        return array_size(F.filter("cuts", lambda threshold: threshold < value))

    value = get("vector", col("axis"))
    child_indices = explode_outer(
        sequence(get_child_index(value - radius), get_child_index(value + radius))
    )
    exploded = df.join(splits, "cell", "left").withColumn("part", child_indices)
    return exploded.withColumn("cell", concat_ws("", "cell", "part"))


def _to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of up to `k` nearest points for each query."""
    k = min(k, len(points))
    indices, distances = [], []
    for batch in np.array_split(
        queries, math.ceil(len(queries) * len(points) / _MAX_DISTANCES_PER_BATCH)
    ):
        squared_distances = sum(
            (batch[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
        )
        indices.append(np.argpartition(squared_distances, k - 1, axis=1)[:, :k])
        distances.append(
            np.sqrt(np.take_along_axis(squared_distances, indices[-1], axis=1))
        )
    return np.concatenate(indices), np.concatenate(distances)
