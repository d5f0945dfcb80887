"""Deterministic k-means whose result is independent of partition count and row order.

Random choices are derived from a hash of the point id, and centroids are summed in fixed-point arithmetic.
Multiple runs share each pass over the points, and only centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    rint,
    try_divide,
    xxhash64,
)

Centroids = list[list[float]]

# Coordinates and costs are quantized to integer multiples of this step, so sums are independent of row order.
_QUANTIZATION_STEP = 1e-6


def _nearest_centroid_sql(centres: Centroids) -> str:
    """Build SQL for a (cost, cluster) struct with the squared distance to the nearest centroid and its index."""
    # Spark passes arrays to generated code by reference, so the compiled code is reused across iterations.
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})" for centre in centres
    )
    squared_distance_sql = " + ".join(
        f"pow(vector[{axis}] - centre[{axis}], 2)" for axis in range(len(centres[0]))
    )
    return f"array_min(transform(array({centroids_sql}), (centre, cluster) -> struct({squared_distance_sql} AS cost, cluster AS cluster)))"


def assign_cluster(centres: Centroids) -> Column:
    """Return the index of the centroid nearest to the `vector` column, breaking ties by lowest index."""
    return expr(_nearest_centroid_sql(centres))["cluster"] if centres else lit(0)


def _starts(points: DataFrame, k: int, num_runs: int) -> list[Centroids]:
    """Initialize each run with k-means++, sampling in proportion to squared distance from the nearest centroid."""
    initial_centroids: list[Centroids] = [[] for _ in range(num_runs)]
    for step in range(k):
        sample_exprs = []
        for run, centres in enumerate(initial_centroids):
            uniform = (pmod(xxhash64("id", lit([run, step])), lit(1 << 40)) + 0.5) / (
                1 << 40
            )
            weight = (
                expr(_nearest_centroid_sql(centres))["cost"] if centres else lit(1.0)
            )
            sample_exprs.append(min_by("vector", try_divide(-log(uniform), weight)))
        for centres, sample in zip(
            initial_centroids, points.agg(*sample_exprs).first()
        ):
            centres += [sample] if sample else []
    return initial_centroids


def _run_lloyd_iteration(
    points: DataFrame, centroids_by_run: Sequence[Centroids]
) -> list[tuple[int, Centroids]]:
    """Return the cost of the current centroids and the updated centroids for each run."""

    def sum_quantized(value: Column) -> Column:
        return F.sum(rint(value / _QUANTIZATION_STEP).cast("bigint"))

    nearest_by_run = expr(
        f"array({', '.join(map(_nearest_centroid_sql, centroids_by_run))})"
    )
    mean = array(
        *[
            sum_quantized(col("vector")[axis]) * _QUANTIZATION_STEP / count("*")
            for axis in range(len(centroids_by_run[0][0]))
        ]
    )
    assignments = points.select(
        "vector", posexplode(nearest_by_run).alias("attempt", "nearest")
    )
    clusters = sorted(
        assignments.groupBy("attempt", "nearest.cluster")
        .agg(sum_quantized(col("nearest.cost")), mean)
        .collect()
    )
    clusters_by_run = [
        [cluster for cluster in clusters if cluster[0] == run]
        for run in range(len(centroids_by_run))
    ]
    return [
        (
            sum(cost for *_, cost, _ in run_clusters),
            [centre for *_, centre in run_clusters],
        )
        for run_clusters in clusters_by_run
    ]


def fit_centroids(
    points: DataFrame, k: int, num_runs: int = 4, tolerance: float = 0.01
) -> Centroids:
    """Fit up to `k` centroids to materialized (id, vector) points, keeping the best run of Lloyd's algorithm.

    Iteration stops when no run's relative cost improvement exceeds `tolerance`.
    """
    centroids_by_run = _starts(points, k, num_runs)
    if not centroids_by_run[0]:
        return []
    costs = [float("inf")] * num_runs
    while True:
        results = _run_lloyd_iteration(points, centroids_by_run)
        if all(
            cost >= (1 - tolerance) * previous_cost
            for (cost, _), previous_cost in zip(results, costs)
        ):
            return min(results)[1]
        costs, centroids_by_run = zip(*results)
