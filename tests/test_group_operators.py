"""Test the operators that handle skewed keys against naive Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from sunward.operators import bridges, joins, prefix_sums, ranking, sequences
from tests.builders import make_df, june
from tests.comparison import assert_rows

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture(params=[1, 2])
def draw(request):
    return random.Random(request.param)


def test_last_per_key_returns_whole_row_and_sorts_nulls_first(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), (None, 1, "z")]
    df = make_df(spark, "key string, at int, value string", rows)
    assert_rows(
        ranking.last_per_key(df, ["key"], ["at"]), [("a", 2, None), (None, 1, "z")]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_sum_carries_across_partitions(spark, draw, keys):
    rows = [
        (draw.choice(SKEWED_KEYS), at, draw.choice([None, 0, 1, 7, -2]))
        for at in draw.sample(range(200), 200)
    ]
    df = make_df(spark, "key string, at int, amount int", rows)
    expected = [
        (
            *row,
            sum(
                amount or 0
                for key, at, amount in rows
                if at < row[1] and (key == row[0] or not keys)
            ),
        )
        for row in rows
    ]
    assert_rows(
        prefix_sums.exclusive_prefix_sum(df, keys, ["at"], col("amount"), "total"),
        expected,
    )


def test_medians_and_ranks(spark, draw):
    values = [0.0, -0.0, 1.0, 1.0, 1.0001, -3.5, 1e12, None]
    rows = [
        (
            draw.choice(SKEWED_KEYS),
            draw.choice([*values, draw.uniform(-9, 9), draw.uniform(-9, 9)]),
        )
        for _ in range(150)
    ]
    rows += [("pair", 1.0), ("pair", 4.0), ("single", 2.0), ("unknown", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    df = make_df(spark, "key string, value double", rows)
    medians = [
        (key, statistics.median(group_values)) for key, group_values in groups.items()
    ]
    assert_rows(ranking.exact_median(df, ["key"], "value", "median"), medians)
    ranks = [
        (key, v, None if v is None else 1 + sum(other > v for other in groups[key]))
        for key, v in rows
    ]
    assert_rows(ranking.rank_descending(df, ["key"], col("value"), "rank"), ranks)


def test_pareto_front(spark, draw):
    pairs = [(draw.randrange(6), draw.randrange(6)) for _ in range(200)]
    rows = [
        (draw.choice(SKEWED_KEYS), x, y, draw.randrange(3) - x - y) for x, y in pairs
    ]

    def dominates(other, row):
        return (
            other[0] == row[0]
            and other != row
            and all(a <= b for a, b in zip(other[1:], row[1:]))
        )

    df = make_df(spark, "key string, x int, y int, z int", rows)
    front = ranking.pareto_front(df, ["key"], list(map(col, "xyz")), spread_by="x")
    assert_rows(
        front, [row for row in rows if not any(dominates(other, row) for other in rows)]
    )


def test_runs_span_hour_boundaries_and_split_on_value_change(spark, draw):
    timestamps = [
        june(1) + timedelta(minutes=20 * draw.randrange(90)) for _ in range(250)
    ]
    rows = [
        (draw.choice(SKEWED_KEYS), ts, row_id, draw.choice([*"xxxxxy", None]))
        for row_id, ts in enumerate(timestamps)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        sorted_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1:3]
        )
        runs = [list(run) for _, run in groupby(sorted_rows, key=lambda row: row[3])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            ids = run[0][2], run[-1][2], next_run and next_run[0][2]
            expected.append((key, run[0][3], *ids, len(run)))
    df = make_df(spark, "key string, at timestamp_ntz, id int, value string", rows)
    actual = sequences.runs(df, ["key"], "at", "id", "value")
    assert_rows(
        actual.select("key", "value", "first.id", "last.id", "next.id", "length"),
        expected,
    )


def test_as_of_join(spark, draw):
    def random_timestamp():
        return june(1) + timedelta(minutes=15 * draw.randrange(80))

    versions = {
        (draw.choice(SKEWED_KEYS), random_timestamp()): draw.choice(
            [None, 1, 2, 3, 4, 5]
        )
        for _ in range(30)
    }
    events = [
        (draw.choice([*SKEWED_KEYS, "unlisted"]), random_timestamp())
        for _ in range(150)
    ] + [("hot", None), *versions]

    def get_value_as_of(key, as_of):
        timestamps = [
            ts
            for other, ts in versions
            if key is not None and as_of is not None and other == key and ts <= as_of
        ]
        return versions[key, max(timestamps)] if timestamps else None

    joined = sequences.as_of_join(
        make_df(spark, "key string, at timestamp_ntz", events),
        make_df(
            spark,
            "key string, at timestamp_ntz, value int",
            [(*key, value) for key, value in versions.items()],
        ),
        ["key"],
        "at",
    )
    assert_rows(joined, [(*event, get_value_as_of(*event)) for event in events])


def random_pairs(rng, n, left_cardinality, right_cardinality):
    def random_value(cardinality):
        return rng.choice([0, None, *(rng.randrange(cardinality) for _ in range(4))])

    return [
        (random_value(left_cardinality), random_value(right_cardinality))
        for _ in range(n)
    ]


def known_pairs(pairs):
    return {pair for pair in pairs if None not in pair}


@pytest.mark.parametrize("fan_out", [0, 1000], ids=["anchored", "plain"])
def test_counts_distinct_items_per_label_and_target(spark, draw, fan_out):
    tables = (
        random_pairs(draw, 80, 30, 3),
        random_pairs(draw, 100, 30, 15),
        random_pairs(draw, 50, 15, 8),
    )
    labels, links, targets = map(known_pairs, tables)
    paths = {
        (label, target, item)
        for item, label in labels
        for via, target in targets
        if (item, via) in links
    }
    expected = [
        (*key, count) for key, count in Counter(path[:2] for path in paths).items()
    ]
    assert_rows(
        bridges.count_items_reaching_targets(
            *[make_df(spark, "a int, b int", pairs) for pairs in tables], fan_out
        ),
        expected,
    )


@pytest.mark.parametrize("fan_out", [0, 1000], ids=["anchored", "plain"])
def test_find_collisions(spark, draw, fan_out):
    tables = random_pairs(draw, 80, 25, 12), random_pairs(draw, 100, 25, 10)
    labels, links = map(known_pairs, tables)
    groups = defaultdict(set)
    for item, via in links:
        for label in (label for labeled_item, label in labels if labeled_item == item):
            groups[via, label].add(item)
    expected = [
        (*key, len(items), min(items))
        for key, items in groups.items()
        if len(items) > 1
    ]
    assert_rows(
        bridges.find_collisions(
            *[make_df(spark, "a int, b int", pairs) for pairs in tables], fan_out
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_bytes", [0, joins.BROADCAST_BYTES], ids=["salted", "broadcast"]
)
def test_expanding_join_matches_inner_join(spark, draw, max_bytes):
    left = random_pairs(draw, 40, 5, 20)
    right = random_pairs(draw, 40, 5, 20)
    joined = joins.expanding_join(
        make_df(spark, "key int, a int", left),
        make_df(spark, "key int, b int", right),
        "key",
        "a",
        max_bytes,
    )
    assert_rows(
        joined,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key == right_key and key is not None
        ],
    )


def test_repeat_rows_produces_exact_counts(spark):
    counts = [(1, 1), (2, 1024), (3, 1025), (4, 5000)]
    assert_rows(
        joins.repeat_rows(make_df(spark, "key int, n bigint", counts), "n")
        .groupBy("key")
        .count(),
        counts,
    )
