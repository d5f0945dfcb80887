"""Exact top-k search by inner product over a pivot-distance index (Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance from it. A pivot's vectors are sorted by distance and
split into equal-sized annuli, so a skewed pivot or a heavily duplicated vector is spread over many tasks. By the
triangle inequality, the gap between a query's pivot distance and an annulus's radii is a lower bound on its
distance to any vector in that annulus, which gives an upper bound on the scores there.

Each query first searches the annulus nearest to its own key to get a score threshold: its k-th best score so far.
It is then routed only to annuli whose upper bound meets that threshold. Within an annulus it scans thinner rings,
raising the threshold, and stops when no remaining ring can meet it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    transform,
)

from sunward.llm import arrays
from sunward.llm.sampling import hash_to_unit_interval
from sunward.operators.joins import broadcast_if_small
from sunward.operators.prefix_sums import exclusive_prefix_sum
from sunward.operators.ranking import first_per_key, top_per_group
from sunward.session import ship_package, get_shuffle_partitions
from sunward.sources.scratch import materialize, materialize_with_aggregates

Numbers = TypeVar("Numbers", Column, np.ndarray)

_ANNULUS_KEY = ["pivot", "annulus"]
_RING_SIZE = 256
_PIVOT_REFINEMENTS = 5
_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
_RESULTS_SCHEMA = "query bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize (vec_id, embedding) rows to (vec_id, vector), mapping each component x to floor(scale * x).

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its norm is so
    large that its scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * _products(points, pivots)
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def _score_upper_bound(
    norm: Numbers,
    distance: Numbers,
    inner: Numbers,
    outer: Numbers,
    longest: Numbers,
    greatest: Callable,
) -> Numbers:
    """Return an upper bound on a query's score against vectors between the radii, given its norm and pivot distance.

    The inner product equals (|q|^2 + |x|^2 - |q - x|^2) / 2. A tolerance is added for rounding error in the distances.
    """
    gap = greatest(greatest(inner - distance, distance - outer), 0 * distance)
    scale = norm + longest + distance + outer
    return (norm * norm + longest * longest - gap * gap) / 2 + 1e-6 * scale * scale


def _choose_pivots(vectors: DataFrame, n_pivots: int, sample_size: int) -> np.ndarray:
    """Return k-means centroids of a deterministic sample. Pivots affect pruning efficiency, never the results."""
    # Without this filter, every partition would send a full sample to the single task that applies the limit.
    prefiltered = vectors.where(
        hash_to_unit_interval("vec_id") * vectors.count() < 2 * sample_size + 16
    )
    sample = _to_padded_matrix(
        prefiltered.orderBy(hash_to_unit_interval("vec_id"), "vector")
        .limit(sample_size)
        .toArrow()["vector"]
    )
    if not sample.size:
        return np.zeros((1, 0))
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]]
    for _ in range(_PIVOT_REFINEMENTS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_to_pivot(vector: str, pivots: np.ndarray) -> Column:
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors)
        distances = _distances(points, pivots)
        return arrays.struct_array(
            pivot=distances.argmin(axis=1).astype(np.int32),
            distance=distances.min(axis=1),
            norm=np.linalg.norm(points, axis=1),
            distances=arrays.list_array(
                distances.ravel(), len(pivots) * np.arange(len(points) + 1)
            ),
        )

    return_type = (
        "struct<pivot:int,distance:double,norm:double,distances:array<double>>"
    )
    return arrow_udf(find_nearest_pivot, return_type).asNondeterministic()(vector)


def _search_annulus(members: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` vectors in one annulus, excluding those below its incoming score threshold."""
    members = members.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
    ids, radii, norms = (
        members[name].to_numpy() for name in ("vec_id", "distance", "norm")
    )
    query_ids, query_norms, distances = (
        probes[name].to_numpy()[:, None] for name in ("query_id", "norm", "distance")
    )
    thresholds, threshold_ids = (
        probes[name].to_numpy().copy() for name in ("floor", "floor_id")
    )
    points = _to_padded_matrix(members["vector"])
    queries = _to_padded_matrix(probes["vector"])
    if norms.max(initial=0) * query_norms.max(initial=0) >= 2**52:
        # Beyond this magnitude, doubles can no longer represent every partial sum exactly.
        points = points.astype(np.int64)
        queries = queries.astype(np.int64)

    starts = np.arange(0, len(members), _RING_SIZE)
    outer_radii = np.maximum.reduceat(radii, starts)
    max_norms = np.maximum.reduceat(norms, starts)
    bounds = _score_upper_bound(
        query_norms, distances, radii[starts], outer_radii, max_norms, np.maximum
    )
    best = np.empty((3, 0), np.int64)
    for next_rings in np.argsort(-bounds, axis=1, kind="stable").T:
        is_active = bounds[np.arange(len(bounds)), next_rings] >= thresholds
        if not is_active.any():
            break
        candidates = [best]
        for ring in np.unique(next_rings[is_active]):
            query_idx = np.flatnonzero(is_active & (next_rings == ring))
            ring_slice = slice(*(starts[ring] + [0, _RING_SIZE]))
            scores = _products(queries[query_idx], points[ring_slice]).astype(np.int64)
            threshold = thresholds[query_idx, None]
            is_candidate = (scores > threshold) | (scores == threshold) & (
                ids[ring_slice] <= threshold_ids[query_idx, None]
            )
            if scores.shape[1] > k:
                is_candidate &= (
                    scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
                )
            row, column = np.nonzero(
                is_candidate & (ids[ring_slice] != query_ids[query_idx])
            )
            candidates.append(
                np.stack([query_idx[row], ids[ring_slice][column], scores[row, column]])
            )
        best = np.concatenate(candidates, axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = arrays.concat_ranges(1, np.bincount(best[0]))
        kth_query_idx, kth_ids, kth_scores = best[:, rank == k]
        threshold_ids[kth_query_idx], thresholds[kth_query_idx] = kth_ids, kth_scores
        best = best[:, rank <= k]
    return pa.table(
        {"query": probes["query"].take(best[0]), "vec_id": best[1], "score": best[2]}
    )


@dataclass(frozen=True)
class PivotIndex:
    """Index of each vector's key and annulus, plus one (pivot, annulus, inner, outer, longest) row per annulus."""

    pivots: np.ndarray
    members: DataFrame
    annuli: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 32,
        annulus_size: int = 8192,
        sample_size: int = 8192,
    ) -> PivotIndex:
        """Index all rows from `quantize`, using pivots fitted on at most `sample_size` of them."""
        ship_package(vectors.sparkSession)
        vectors = vectors.select("vec_id", "vector")
        pivots = _choose_pivots(vectors, n_pivots, sample_size)
        assigned = vectors.withColumn("at", _assign_to_pivot("vector", pivots))
        keyed = materialize(
            assigned.select("vec_id", "vector", "at.pivot", "at.distance", "at.norm")
        )
        ranked = exclusive_prefix_sum(
            keyed, ["pivot"], ["distance", "vec_id"], lit(1), "rank"
        )
        members = materialize(
            ranked.withColumn("annulus", expr(f"rank div {annulus_size}")).drop("rank")
        )
        annuli = members.groupBy(*_ANNULUS_KEY).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("longest"),
        )
        return cls(pivots, members, broadcast_if_small(annuli))

    def _visit(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Search each annulus once per query block routed to it. This is compute-heavy relative to its input size."""
        group_keys = [*_ANNULUS_KEY, "block"]
        n_partitions = get_shuffle_partitions(routed_queries.sparkSession)
        members = self.members.join(
            routed_queries.select(*group_keys).distinct(), _ANNULUS_KEY
        ).repartition(n_partitions, *group_keys)
        probes = routed_queries.select(
            *group_keys,
            "query",
            "query_id",
            "vector",
            "norm",
            "distance",
            "floor",
            "floor_id",
        )
        return (
            members.groupBy(*group_keys)
            .cogroup(
                probes.toDF(*probes.columns)
                .repartition(n_partitions, *group_keys)
                .groupBy(*group_keys)
            )
            .applyInArrow(
                lambda member_rows, probe_rows: _search_annulus(
                    member_rows, probe_rows, k
                ),
                _RESULTS_SCHEMA,
            )
        )

    def top_k(
        self, queries: DataFrame, k: int, queries_per_block: int = 4096
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) rows for the `k` highest inner products of each `quantize` row.

        A query never matches its own id. Ties go to the smaller id, and a query with fewer than `k` candidates
        returns them all. Shorter vectors are zero-padded. Neither queries nor candidates are deduplicated.
        The result is empty if there are no queries or the index is empty.
        """
        numbered = queries.select(
            monotonically_increasing_id().alias("query"),
            col("vec_id").alias("query_id"),
            "vector",
            _assign_to_pivot("vector", self.pivots).alias("at"),
        )
        keyed_queries, stats = materialize_with_aggregates(numbered, n=count("*"))
        block = pmod(F.hash("query"), lit(stats["n"] // queries_per_block + 1))
        keyed_queries = keyed_queries.select(
            "query", "query_id", "vector", "at.*", block.alias("block")
        )
        bound = _score_upper_bound(
            *map(col, ["norm", "distance", "inner", "outer", "longest"]), F.greatest
        )
        sort_order = [desc("score"), "vec_id"]

        initial_probes = materialize(
            first_per_key(
                keyed_queries.join(self.annuli, "pivot", "left"),
                ["query"],
                [-bound, "annulus"],
            )
        )
        no_threshold = {
            "floor": lit(_NO_SCORE_THRESHOLD),
            "floor_id": lit(0).cast("bigint"),
        }
        initial_hits = materialize(
            self._visit(
                initial_probes.where(col("annulus").isNotNull()).withColumns(
                    no_threshold
                ),
                k,
            )
        )
        thresholds = top_per_group(initial_hits, ["query"], sort_order, k).where(
            col("position") == k
        )

        candidate_probes = initial_probes.join(thresholds, "query", "left").select(
            "query",
            "query_id",
            "vector",
            "norm",
            "block",
            struct(*_ANNULUS_KEY).alias("home"),
            coalesce("score", no_threshold["floor"]).alias("floor"),
            coalesce("vec_id", no_threshold["floor_id"]).alias("floor_id"),
            posexplode("distances").alias("pivot", "distance"),
        )
        should_probe = (bound >= col("floor")) & (struct(*_ANNULUS_KEY) != col("home"))
        remaining_hits = self._visit(
            candidate_probes.join(self.annuli, "pivot").where(should_probe), k
        )
        top_hits = top_per_group(
            initial_hits.union(remaining_hits), ["query"], sort_order, k
        )
        with_query_ids = top_hits.join(
            keyed_queries.select("query", "query_id"), "query"
        )
        return with_query_ids.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )
