"""Tests for silver-layer transformations, using hand-calculated expected results."""

from datetime import date

from sunward.plans import silver
from sunward.queries import silver as queries
from sunward.vocabulary import POPULATION_VARIABLE, US_GEO_ID, ZIP_LEVEL
from tests.builders import make_estimate, make_forecast, make_df, message, make_raw_df
from tests.comparison import assert_rows, data_dir


def make_country_city_row(city):
    return US_GEO_ID, "USA", "Country", city, city, "City"


def make_city_zip_row(city, postal_code):
    return city, city, "City", f"zip/{postal_code}", postal_code, ZIP_LEVEL


def test_flight_emissions_averages_per_row_ratios(spark):
    co2_and_seats = [(10.0, 100), (60.0, 200), (5.0, 0), (None, 50), (5.0, None)]
    rows = [make_estimate(1, *values) for values in co2_and_seats]
    rows += [
        make_estimate(2, 1.0, -10, ("BBB", None)),
        make_estimate(3, 1.0, 0, ("CCC", "AAA")),
    ]
    assert_rows(
        silver.flight_emissions(make_raw_df(spark, "emissions", rows)),
        [("AAA", "BBB", 200.0), ("BBB", None, -100.0)],
    )


def test_punctuality_ignores_null_labels_and_counts_unrecognized_labels_as_late(spark):
    rows = [
        message(1, 1, label) for label in ("OnTime", "Early", "Delayed", "ontime", None)
    ]
    rows.append(message(2, 2, None, ("BBB", "AAA")))
    assert_rows(
        silver.flight_punctuality(make_raw_df(spark, "flight_status", rows)),
        [("AAA", "BBB", 50.0)],
    )


def test_major_cities_filters_by_peak_population_since_2020(spark):
    observations = [
        ("shrunk", date(2020, 1, 1), 120_000.0),
        ("shrunk", date(2022, 1, 1), 90_000.0),
        ("at the limit", date(2021, 1, 1), 100_000.0),
        ("too early", date(2019, 12, 31), 500_000.0),
        ("abroad", date(2021, 1, 1), 500_000.0),
    ]
    timeseries_df = make_raw_df(
        spark,
        "geo_timeseries",
        [(city, POPULATION_VARIABLE, *rest) for city, *rest in observations],
    )
    geo_index_df = make_raw_df(
        spark, "geo_index", [(city, None, "City") for city, *_ in observations]
    )
    relationships_df = make_raw_df(
        spark,
        "geo_relationships",
        [make_country_city_row(city) for city, *_ in observations[:-1]],
    )
    assert_rows(
        silver.major_cities(
            silver.get_population_observations(timeseries_df),
            geo_index_df,
            relationships_df,
        ),
        [("shrunk", None, 120_000.0)],
    )


def test_duplicate_relationships_fan_out_city_zip_rows(spark):
    relationships = (
        [make_country_city_row("a")] * 2
        + [make_city_zip_row("a", "01")] * 3
        + [make_city_zip_row("abroad", "02")]
    )
    zip_codes_df = silver.zip_codes_in_city(
        silver.city_zips(make_raw_df(spark, "geo_relationships", relationships))
    )
    assert_rows(zip_codes_df, [("a", "a", "zip/01", "01")] * 6)


def test_city_weather_weights_zip_codes_by_relationship_count_not_day_count(spark):
    relationships = [
        make_country_city_row("even"),
        make_city_zip_row("even", "01"),
        make_city_zip_row("even", "1"),
        make_city_zip_row("even", "03"),
    ]
    relationships += [
        make_country_city_row("doubled"),
        make_city_zip_row("doubled", "01"),
        make_city_zip_row("doubled", "1"),
        make_city_zip_row("doubled", "1"),
    ]
    forecasts = [make_forecast("01", 1, day, 60.0) for day in (1, 2, 3)] + [
        make_forecast("1", 1, 1, 90.0),
        make_forecast("03", 1, 1, None),
    ]
    weather_df = silver.city_weather(
        make_df(spark, "geo_id string", [("even",), ("doubled",), ("without zips",)]),
        silver.city_postal_codes(
            silver.city_zips(make_raw_df(spark, "geo_relationships", relationships))
        ),
        silver.weather_forecast(make_raw_df(spark, "forecast_day", forecasts)),
    )
    assert_rows(
        weather_df,
        [("even", 75.0, None, None, None), ("doubled", 80.0, None, None, None)],
    )


def test_attraction_counts_include_every_address_and_duplicate_row(spark):
    counts_df = silver.attraction_counts(
        make_raw_df(
            spark,
            "poi",
            [
                ("z", "", "Zoo"),
                ("q", "", "Aquarium"),
                ("q", "", "Aquarium"),
                ("c", "", "zoo"),
            ],
        ),
        make_raw_df(
            spark,
            "poi_addresses",
            [("z", "1"), ("z", "2"), ("q", "3"), ("q", "3"), ("c", "4"), (None, "1")],
        ),
        make_raw_df(
            spark,
            "addresses",
            [
                {"address_id": address_id, "id_city": city, "id_country": US_GEO_ID}
                for address_id, city in zip("12334", "aabbc")
            ],
        ),
    )
    assert_rows(counts_df, [("a", 0, 2, 0), ("b", 8, 0, 0)])


def test_city_and_zip_code_queries_return_sorted_rows(spark):
    populations = [
        row.total_population
        for row in queries.major_us_cities(spark, data_dir("sf0.01")).collect()
    ]
    city_ids = [
        row.city_geo_id
        for row in queries.zip_codes_in_city(spark, data_dir("sf0.01")).collect()
    ]
    assert populations and populations == sorted(populations, reverse=True)
    assert city_ids and city_ids == sorted(city_ids)
