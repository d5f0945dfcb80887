import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sunward.llm import vector_search
from sunward.llm.vector_search import PivotIndex, quantize
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        quantize(
            with_clashing_columns(
                make_df(spark, "vec_id bigint, embedding array<double>", rows)
            )
        )
    )


def test_top_k_matches_brute_force_with_ties_skew_and_edge_cases(spark):
    rng = Random(0)
    random_vectors = [
        [rng.gauss(centre, 0.3) for centre in (n % 5 - 2, n % 3, 0)]
        for n in range(1200)
    ]
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [-0.001, 1.0, 1.0, 9.0],
    ]
    embeddings = (
        random_vectors
        + [[2.0, 2.0, 0.5]] * 600
        + [vector for vector in edge_cases for _ in range(7)]
    )
    rows = [
        *enumerate(embeddings),
        (None, [9.0] * 3),
        (7, random_vectors[7]),
        (8, random_vectors[8]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    index = PivotIndex.build(vectors_df, n_pivots=4, annulus_size=400, sample_size=200)
    assert (
        index.members.groupBy("pivot", "annulus")
        .count()
        .agg({"count": "max"})
        .first()[0]
        == 400
    )
    assert_rows(
        index.top_k(vectors_df.where("vec_id % 7 = 0"), 20, queries_per_block=100),
        plain.top_k(rows, 20, every=7),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0])],
        [(1, [2.0**24 + 1, 1 / 64]), (2, [2.0**24 - 1, 3 / 64]), (3, [-1.0])],
    ],
)
def test_returns_all_candidates_with_exact_scores_when_fewer_than_k(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert_rows(
        PivotIndex.build(vectors_df).top_k(vectors_df, 20), plain.top_k(rows, 20)
    )


def test_pruning_bound_terminates_search_early(monkeypatch):
    angles = np.linspace(0, math.pi, 20_000)
    vectors = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    columns = {
        "vector": list(vectors),
        "norm": np.linalg.norm(vectors, axis=1),
        "distance": np.linalg.norm(vectors - vectors[0], axis=1),
    }
    members = pa.table({"vec_id": np.arange(len(vectors)), **columns})
    query_fields = {"query": 0, "query_id": 9000, "floor": -(2**63), "floor_id": 0}
    comparison_counts = []
    original_products = vector_search._products
    monkeypatch.setattr(
        vector_search,
        "_products",
        lambda left, right: comparison_counts.append(len(right))
        or original_products(left, right),
    )
    neighbours = vector_search._search_annulus(
        members,
        pa.Table.from_pylist([members[9000:9001].to_pylist()[0] | query_fields]),
        5,
    )
    expected_ids = [
        vec_id
        for vec_id in np.argsort(-vectors @ vectors[9000], kind="stable")
        if vec_id != 9000
    ][:5]
    assert (
        neighbours["vec_id"].to_pylist() == expected_ids
        and sum(comparison_counts) < len(vectors) / 20
    )
