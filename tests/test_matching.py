"""Test spatial, fuzzy and nearest-neighbour matching against brute-force pairwise comparison in Python."""

import math
import random
from collections import defaultdict
from functools import cache

import pytest

from sunward.operators.fuzzy import join_within_one_edit
from sunward.operators.neighbours import find_nearest_neighbours
from sunward.operators.spatial import join_within_distance
from sunward.plans.airports import suggest_city_name_corrections
from tests.builders import make_df, make_raw_df
from tests.comparison import assert_rows


def great_circle_distance_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def test_spatial_join_matches_across_poles_and_antimeridian(spark):
    rng = random.Random(1)

    def random_position():
        near_pole = rng.choice([-1, 1]) * rng.uniform(89.6, 90), rng.uniform(-180, 180)
        near_antimeridian = rng.uniform(-0.4, 0.4), rng.choice([-1, 1]) * rng.uniform(
            179.6, 180
        )
        return rng.choice(
            [
                near_pole,
                near_antimeridian,
                (rng.uniform(40, 41), rng.uniform(-101, -100)),
                (0.0, 0.0),
            ]
        )

    points = [random_position() for _ in range(300)]
    centres = [random_position() for _ in range(40)]
    invalid = [(-1, None, 0.0), (-2, 90.1, 0.0), (-3, 0.0, 360.0)]

    def make_positions_df(id_col, positions):
        rows = [(row_id, *coords) for row_id, coords in enumerate(positions)]
        return make_df(
            spark, f"{id_col} int, latitude double, longitude double", rows + invalid
        )

    pairs = [
        (i, j, great_circle_distance_km(point, centre))
        for i, point in enumerate(points)
        for j, centre in enumerate(centres)
    ]
    actual = join_within_distance(
        make_positions_df("point", points), make_positions_df("centre", centres), 25
    )
    assert_rows(actual, [pair for pair in pairs if pair[2] <= 25])


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_fuzzy_join_matches_strings_within_one_edit(spark):
    rng = random.Random(1)
    left, right = (
        {"".join(rng.choices("ab𝔸é", k=rng.randrange(6))) for _ in range(120)}
        for _ in range(2)
    )
    actual = join_within_one_edit(
        make_df(spark, "a string", zip(left)),
        "a",
        make_df(spark, "b string", zip(right)),
        "b",
    )
    expected = [(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 1]
    assert_rows(actual.select("a", "b", "edits"), expected)


def test_city_name_corrections_prefer_fewest_edits_then_lowest_id(spark):
    cities = [
        ("3", "Cañon"),
        ("4", "Cañon"),
        ("1", "Canton"),
        ("5", "Avon"),
        ("2", "Avin"),
    ]
    cities += [(None, "Brill"), ("6", None)]
    geo_index = make_raw_df(
        spark,
        "geo_index",
        [(*city, "City") for city in cities] + [("0", "Dover", "County")],
    )
    suggestions = {
        " CAN\u0303ON ": ("3", "Cañon", 0),
        "Aven": ("2", "Avin", 1),
        "Cantons": ("1", "Canton", 1),
        "Aovn": (None, None, None),
        "Brill": (None, None, None),
        "Dover": (None, None, None),
    }
    lookup = make_df(
        spark,
        "iata string, city string",
        [(str(city), city) for city in [*suggestions, "Avon", None]],
    )
    assert_rows(
        suggest_city_name_corrections(lookup, geo_index),
        [(city, city, *best) for city, best in suggestions.items()],
    )


@pytest.mark.parametrize(
    ("n_points", "cell_size"), [(0, 512), (1, 512), (4, 512), (600, 20)]
)
def test_nearest_neighbours_are_exact(spark, n_points, cell_size):
    rng = random.Random(n_points)

    def random_vector():
        lattice_point = [float(rng.randrange(3)) for _ in range(3)]
        return rng.choice(
            [[1.0, 1.0, 1.0], lattice_point, [rng.gauss(0, 1) ** 3 for _ in range(3)]]
        )

    points = {f"p{i}": random_vector() for i in range(n_points)}
    actual = defaultdict(list)
    df = make_df(spark, "id string, vector array<double>", points.items())
    for point_id, neighbour_id, distance in (
        find_nearest_neighbours(df, 5, cell_size).distinct().collect()
    ):
        assert point_id != neighbour_id and distance == pytest.approx(
            math.dist(points[point_id], points[neighbour_id])
        )
        actual[point_id].append(distance)
    for point_id, vector in points.items():
        expected = sorted(
            math.dist(vector, other)
            for other_id, other in points.items()
            if other_id != point_id
        )[:5]
        assert sorted(actual[point_id]) == pytest.approx(expected)
