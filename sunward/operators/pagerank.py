"""Weighted PageRank with a guaranteed error bound.

Let A be the damped transition matrix. If dangling nodes teleport uniformly, PageRank is proportional
to the solution of x = 1 + Ax. An estimate with residual r = 1 + Ax - x has a relative error of at
most max|r| for every node, so that is the convergence criterion.

Adding r to x turns the residual into Ar, which is plain power iteration. Each pass computes r, Ar, A^2 r
and so on in one Spark job, then adds the linear combination that minimizes the residual. This
extrapolation saves most of the iterations; only the vectors' inner products are collected to the driver.

The edges are partitioned once. If the node state is small enough, it is broadcast to edges partitioned by
destination, so steps need no shuffle. Otherwise edges are partitioned by source and only partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, struct, when

from sunward.operators.graph import add_self_loops
from sunward.operators.joins import BROADCAST_BYTES, skew_join
from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_aggregates,
    compute_aggregates,
)

_STEPS_PER_PASS = 8
_POWER_COLUMNS = [f"power_{step}" for step in range(_STEPS_PER_PASS + 1)]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return PageRank as (node, score) for edges (src, dst, weight) with positive weights. Scores sum to 1."""
    edges = materialize(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    normalized_edges = skew_join(edges, out_weights, "src").select(
        "src", "dst", (damping * col("weight") / col("outgoing")).alias("share")
    )
    node_bytes = when(
        col("stay"),
        octet_length(col("src").cast("string")) + 8 * (len(_POWER_COLUMNS) + 3),
    )
    transitions, stats = materialize_with_aggregates(
        add_self_loops(normalized_edges), state_bytes=F.sum(node_bytes)
    )
    if not stats["state_bytes"]:
        return transitions.select(col("src").alias("node"), col("share").alias("score"))
    use_broadcast = stats["state_bytes"] <= max_broadcast_bytes
    # Lost cached partitions are recomputed from the materialized transitions.
    transitions = transitions.repartition(
        get_shuffle_partitions(edges.sparkSession), "dst" if use_broadcast else "src"
    ).persist()
    try:
        transitions.count()
        return _solve(transitions, use_broadcast, tolerance)
    finally:
        transitions.unpersist()


def _solve(transitions: DataFrame, use_broadcast: bool, tolerance: float) -> DataFrame:
    state = transitions.where("stay").select(
        col("src").alias("node"), lit(0.0).alias("x"), lit(1.0).alias("r")
    )
    checkpointer = IterationCheckpointer()
    while True:
        powers = checkpointer.store(
            _compute_residual_powers(state, transitions, use_broadcast)
        )
        gram = _compute_gram_matrix(powers)
        # Power iteration always reduces the residual's L1 norm, so picking the better candidate guarantees convergence.
        candidates = [
            _update_estimate(weights)
            for weights in (
                _solve_least_squares_weights(gram),
                np.ones(_STEPS_PER_PASS),
            )
        ]
        candidate_stats = powers.agg(
            *[struct(F.sum(F.abs(r)), F.max(F.abs(r)), F.sum(x)) for x, r in candidates]
        ).first()
        (_, max_residual, total_score), (x, r) = min(
            zip(candidate_stats, candidates), key=lambda pair: pair[0]
        )
        if max_residual <= tolerance:
            return powers.select("node", (x / total_score).alias("score"))
        state = powers.select("node", x.alias("x"), r.alias("r"))


def _compute_residual_powers(
    state: DataFrame, transitions: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return each node's estimate x and residual powers r, Ar, A^2 r and so on."""
    state = state.withColumnRenamed("r", _POWER_COLUMNS[0])
    passthrough_aggs = {
        name: F.max(when(col("stay"), col(name))).alias(name)
        for name in ("x", *_POWER_COLUMNS)
    }
    for step in range(1, len(_POWER_COLUMNS)):
        incoming_sum = coalesce(
            F.sum(col("share") * col(_POWER_COLUMNS[step - 1])), lit(0.0)
        )
        state = (
            transitions.join(
                state.hint("broadcast" if use_broadcast else "shuffle_hash"),
                col("node") == col("src"),
            )
            .groupBy(col("dst").alias("node"))
            .agg(
                *[passthrough_aggs[name] for name in ("x", *_POWER_COLUMNS[:step])],
                incoming_sum.alias(_POWER_COLUMNS[step]),
            )
        )
    return state


def _compute_gram_matrix(powers: DataFrame) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(_POWER_COLUMNS)), 2))
    products = compute_aggregates(
        powers,
        **{
            f"product_{i}_{j}": expr(f"sum({_POWER_COLUMNS[i]} * {_POWER_COLUMNS[j]})")
            for i, j in pairs
        },
    )
    gram = np.empty((len(_POWER_COLUMNS), len(_POWER_COLUMNS)))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = products[f"product_{i}_{j}"]
    return gram


def _solve_least_squares_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the weights of the residual powers that, added to x, minimize the sum of squared residuals."""
    # Adding the k-th power to x subtracts (k-th power - next power) from the residual.
    difference_matrix = np.eye(len(_POWER_COLUMNS), _STEPS_PER_PASS) - np.eye(
        len(_POWER_COLUMNS), _STEPS_PER_PASS, k=-1
    )
    normal_matrix = difference_matrix.T @ gram @ difference_matrix
    rhs = difference_matrix.T @ gram[:, 0]
    # The powers differ by orders of magnitude, so rescale them before solving.
    norms = np.sqrt(np.diag(normal_matrix).clip(min=0))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    return (
        scale
        * np.linalg.lstsq(
            normal_matrix * np.outer(scale, scale), rhs * scale, rcond=1e-13
        )[0]
    )


def _update_estimate(weights: Sequence[float]) -> tuple[Column, Column]:
    """Return the estimate and its residual after adding the weighted residual powers."""
    x, r = col("x"), col(_POWER_COLUMNS[0])
    for weight, power, next_power in zip(
        map(float, weights), _POWER_COLUMNS, _POWER_COLUMNS[1:]
    ):
        x += weight * col(power)
        r -= weight * (col(power) - col(next_power))
    return x, r
