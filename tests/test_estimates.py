"""Check that sketches, samples and models meet their stated error bounds on the sample tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sunward.jobs.feeds import sample_flights
from sunward.models import categories, climate, emissions, punctuality
from sunward.queries import flights, loads, predictions
from sunward.queries.expected import build_expected_sql
from sunward.sources.raw import Sources
from sunward.vocabulary import WEATHER_MEASURES
from tests.builders import make_estimate, make_df, june, message, make_raw_df, settings
from tests.comparison import assert_rows, data_dir, connect_duckdb

WEATHER_SCHEMA = ", ".join(f"{name} double" for name in WEATHER_MEASURES)


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(sample):
    return lambda sql: connect_duckdb(sample).sql(sql).fetchall()


def test_delay_quantile_rank_error_is_within_half_percent(spark, sample, exact):
    delays = dict(
        exact(
            """
            SELECT arrival_iata_airport_code AS code, list(arrival_delay_minutes ORDER BY arrival_delay_minutes)
            FROM flight_status WHERE code IS NOT NULL AND arrival_delay_minutes IS NOT NULL GROUP BY code"""
        )
    )
    actual = flights.approx_delay_quantiles(spark, sample).collect()
    assert len(actual) == len(delays)
    for airport, n, *quantiles in actual:
        assert n == len(delays[airport])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * n))
            max_rank = math.ceil((probability + 0.005) * n)
            assert value in delays[airport][min_rank - 1 : max_rank]


def test_weekly_distinct_flight_counts_are_within_five_percent(spark, sample, exact):
    exact_counts = exact(
        """
        SELECT departure_iata_airport_code AS code, date_trunc('week', updated_at)::DATE,
               count(*), count(DISTINCT flight_id)
        FROM flight_status WHERE code IS NOT NULL AND flight_id IS NOT NULL GROUP BY ALL"""
    )
    approx_counts = flights.approx_distinct_flights(spark, sample).collect()
    for actual, expected in zip(
        sorted(approx_counts), sorted(exact_counts), strict=True
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_busiest_routes_match_exact_counts(spark, sample, exact):
    expected = exact(
        """
        SELECT departure_iata_airport_code AS a, arrival_iata_airport_code AS b, count(*) AS n, sum(n) OVER () AS total
        FROM flight_status WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b QUALIFY 2000 * n >= total"""
    )
    assert_rows(flights.approx_busiest_routes(spark, sample), expected)


def test_dev_sample_keeps_all_rows_for_ten_percent_of_flights(spark, sample, exact):
    population = exact(
        """
        SELECT flight_id, count(status_id), count(estimate_id)
        FROM (FROM flight_status UNION ALL BY NAME FROM emissions) WHERE flight_id IS NOT NULL GROUP BY flight_id"""
    )
    sampled_rows = loads.dev_flight_sample(spark, sample).collect()
    assert set(map(tuple, sampled_rows)) <= set(population)
    assert abs(len(sampled_rows) - 0.1 * len(population)) <= 1.5 * math.sqrt(
        len(population)
    )

    shuffled_subset_df = (
        Sources(spark, sample)["emissions"].where("flight_id > 5000").repartition(3)
    )
    resampled_ids = {
        row.flight_id for row in sample_flights(shuffled_subset_df).collect()
    }
    assert resampled_ids == {
        row.flight_id
        for row in sampled_rows
        if row.flight_id > 5000 and row.n_estimate_rows
    }


def test_punctuality_is_predicted_on_held_out_flights(spark, sample):
    scored_pdf = predictions.punctuality_model(spark, sample).toPandas()
    assert scored_pdf.p_punctual.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    labels = labelled_pdf.punctual.astype(bool)
    roc_auc = (
        labelled_pdf.p_punctual.rank()[labels].mean() - (labels.sum() + 1) / 2
    ) / (~labels).sum()
    assert len(labelled_pdf) > 3000 and roc_auc >= 0.67
    assert labelled_pdf.p_punctual.mean() == pytest.approx(labels.mean(), abs=0.05)


@pytest.mark.parametrize(
    "history", [[], ["Delayed"] * 3, ["Early"] * 3, ["Early", "Early", "Delayed", None]]
)
def test_future_labels_do_not_leak_into_punctuality_predictions(spark, history):
    train_rows = [
        message(n, n, label, scheduled_departure=june(1))
        for n, label in enumerate(history)
    ]

    def predict_with_label(label):
        test_rows = [
            message(10, 10, label, scheduled_departure=june(2)),
            message(11, 11, None, (None, "unseen"), scheduled_departure=june(3, 9)),
            message(12, 12, label),
        ]
        scored_df = punctuality.predict_held_out_flights(
            make_raw_df(spark, "flight_status", train_rows + test_rows), june(2)
        )
        return {row.flight_id: row.p_punctual for row in scored_df.collect()}

    actual = predict_with_label("Early")
    assert actual.keys() == {10, 11} and all(
        0 <= probability <= 1 for probability in actual.values()
    )
    assert actual == pytest.approx(predict_with_label("Delayed"))


def test_emissions_are_predicted_on_held_out_estimates(spark, sample):
    scored_pdf = predictions.emissions_model(spark, sample).toPandas()
    assert scored_pdf.estimate_id.is_unique and (scored_pdf.predicted_tonnes >= 0).all()
    labelled_pdf = scored_pdf[scored_pdf.reported_tonnes > 0]
    assert (
        len(labelled_pdf) > 1000
        and (labelled_pdf.predicted_tonnes / labelled_pdf.reported_tonnes - 1)
        .abs()
        .median()
        <= 0.10
    )


def test_emissions_model_ignores_decimal_point_errors_and_handles_unseen_aircraft_types(
    spark,
):
    def make_row(estimate_id, tonnes, distance_km, aircraft_type="N1", day=1):
        return make_estimate(
            estimate_id,
            tonnes,
            100,
            aircraft_type=aircraft_type,
            distance_km=distance_km,
            received_at=june(day),
        )

    train_rows = [make_row(n, 2 + n, 100.0 * n) for n in range(1, 12)] + [
        make_row(20, 80.0, 600.0)
    ]
    test_rows = [
        make_row(30, None, 500.0),
        make_row(31, 999.0, 2000.0, day=2),
        make_row(32, 0.0, 300.0, "unseen"),
    ]
    invalid_rows = [make_row(40, None, 0.0), make_row(41, None, 100.0, None)]
    scored_df = emissions.predict_held_out_estimates(
        make_raw_df(spark, "emissions", train_rows + test_rows * 2 + invalid_rows),
        june(2),
    )
    assert_rows(scored_df, [(30, None, 7.0), (31, 999.0, 22.0), (32, 0.0, 5.0)])


def test_similar_destinations_are_five_nearest_neighbours(spark, sample, exact):
    cities = {
        row[0]: row[3:]
        for row in exact(build_expected_sql("weather_joined_with_major_cities"))
        if None not in row[3:]
    }
    stddev = np.std(list(cities.values()), axis=0)
    actual = defaultdict(list)
    for city, neighbour, distance in predictions.similar_destinations(
        spark, sample
    ).collect():
        assert distance == pytest.approx(
            math.dist(cities[city] / stddev, cities[neighbour] / stddev), abs=1e-9
        )
        actual[city].append(distance)
    for city, weather in cities.items():
        distances = sorted(
            math.dist(weather / stddev, other / stddev) for other in cities.values()
        )
        assert sorted(actual[city]) == pytest.approx(distances[1:6], abs=1e-9)


def test_climate_clusters_are_compact_and_deterministic(spark, sample):
    def get_cluster_members(pdf):
        return {frozenset(members) for _, members in pdf.groupby("cluster").postal_code}

    result_df = predictions.climate_clusters(spark, sample)
    clustered_pdf = result_df.toPandas()
    features = clustered_pdf[list(WEATHER_MEASURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(clustered_pdf.cluster).transform(
        "mean"
    )
    assert clustered_pdf.cluster.between(0, 5).all()
    assert (residuals**2).sum().sum() <= 0.3 * (standardized**2).sum().sum()
    assert len(result_df.inputFiles()) > 1
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_cluster_members(
            climate.climate_clusters(
                result_df.drop("cluster").repartition(5)
            ).toPandas()
        ) == get_cluster_members(clustered_pdf)


@pytest.mark.parametrize("n_areas", [0, 1, 3])
def test_identical_climates_are_assigned_to_same_cluster(spark, n_areas):
    rows = [(str(n), 70.0, 1.0, 2.0, 3.0) for n in range(n_areas)]
    rows += [(None, 1.0, 1.0, 1.0, 1.0), ("x", None, 1.0, 1.0, 1.0)]
    clustered_df = climate.climate_clusters(
        make_df(spark, f"postal_code string, {WEATHER_SCHEMA}", rows), attempts=1
    )
    assert Counter(row.cluster for row in clustered_df.collect()) == Counter(
        {0: n_areas}
    )


def test_poi_category_model_meets_accuracy_threshold(spark, sample):
    scored_pdf = predictions.poi_category_model(spark, sample).toPandas()
    labelled_pdf = scored_pdf.dropna(subset="category")
    assert set(scored_pdf.predicted_category) <= set(labelled_pdf.category)
    assert (
        len(labelled_pdf) > 3000
        and (labelled_pdf.category == labelled_pdf.predicted_category).mean() >= 0.7
    )


@pytest.mark.parametrize(
    ("name", "expected"), [(" HILL zoo ", "zoo"), ("Unheard of", "cafe"), ("", "cafe")]
)
def test_poi_label_does_not_leak_into_its_own_prediction(spark, name, expected):
    other_pois = [
        ("1", "City Zoo", "Zoo "),
        ("2", "Hill Coffee", "Cafe"),
        ("3", "Beans", "cafe"),
        ("4", "Hill Zoo", "zoo"),
    ]
    other_pois += [("5", "Mocha", "Cafe"), (None, "Zoo", "Bar"), ("6", None, "Bar")]
    for label in ("Zoo", "Cafe", "Bar", None):
        scored_df = categories.predict_categories(
            make_raw_df(spark, "poi", [*other_pois, ("me", name, label)])
        )
        assert {row.poi_id: row.predicted_category for row in scored_df.collect()}[
            "me"
        ] == expected


def test_single_labelled_poi_gets_null_prediction(spark):
    scored_df = categories.predict_categories(
        make_raw_df(spark, "poi", [("1", "Hill Zoo", "Zoo"), ("2", "Beans", None)])
    )
    assert_rows(scored_df, [("1", "zoo", None), ("2", None, "zoo")])
