"""Test the trip and data quality reports on inputs small enough to verify by hand."""

import pyarrow.parquet as pq
import pytest

from sunward.jobs.gold import declare_gold, find_stale_rows
from sunward.plans import quality, weather
from sunward.plans.shortlist import WITHOUT_ATTRACTIONS
from sunward.queries import flights, sources
from sunward.sources.schemas import SCHEMAS
from tests.builders import (
    make_arrow_table,
    make_estimate,
    make_forecast,
    make_df,
    june,
    message,
    make_raw_df,
)
from tests.comparison import assert_rows


@pytest.fixture
def stored(tmp_path):
    def write_tables(**tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_selects_latest_return_flight_within_five_to_seven_days(spark, stored):
    def make_flight(flight_id, route, departure_time, **overrides):
        return message(
            flight_id,
            flight_id,
            None,
            route,
            scheduled_departure=departure_time,
            scheduled_arrival=june(1, 12),
            **overrides,
        )

    outbound = [make_flight(1, "AB", june(1)), make_flight(2, "AC", june(1))]
    inbound = [
        make_flight(3, "BA", june(7)),
        make_flight(4, "BA", june(8, 12)),
        make_flight(5, "BA", june(8, 12, 1)),
    ]
    inbound += [
        make_flight(6, "CA", june(6, 11)),
        make_flight(7, "CA", june(7), flight_state="Cancelled"),
    ]
    actual = flights.return_flights(
        spark, stored(flight_status=outbound + inbound)
    ).where("flight_id < 3")
    assert_rows(
        actual.select("flight_id", "return_flight_id", "stay_hours"),
        [(1, 4, 168.0), (2, None, None)],
    )


def test_lowest_co2_carrier_uses_latest_estimate_per_flight(spark, stored):
    estimates = [
        (1, "X", 1.0),
        (1, "X", 10.0),
        (2, "X", 14.0),
        (3, "Y", 9.0),
        (4, "Z", 0.0),
    ]
    rows = [
        make_estimate(n, tonnes, 100, flight_id=flight_id, carrier_code=code)
        for n, (flight_id, code, tonnes) in enumerate(estimates)
    ]
    assert_rows(
        flights.greenest_carriers(spark, stored(emissions=rows)),
        [("AAA", "BBB", 2, "Y", 90.0, 20.0)],
    )


def test_punctuality_intervals_and_verdicts_for_small_samples(spark, stored):
    arrivals = (
        [("AB", "Early")] * 8
        + [("AB", "Delayed")] * 2
        + [("AC", "OnTime")] * 4
        + [("AD", "Delayed")] * 4
    )
    rows = [message(n, n, label, route) for n, (route, label) in enumerate(arrivals)]
    actual = flights.punctuality_intervals(spark, stored(flight_status=rows * 2))
    assert_rows(
        actual.selectExpr(
            "arrival_airport", "round(low_pct, 1)", "round(high_pct, 1)", "verdict"
        ),
        [
            ("B", 49.0, 94.3, "undecided"),
            ("C", 51.0, 100.0, "punctual"),
            ("D", 0.0, 49.0, "unpunctual"),
        ],
    )


def test_arrival_only_airport_outranks_its_origin(spark, stored):
    ranks = flights.airport_hub_rank(spark, stored(flight_status=[message(1, 1, None)]))
    assert_rows(ranks, [("AAA", 1 / 2.85), ("BBB", 1.85 / 2.85)])


def test_preview_is_limited_to_100_rows_per_source(spark, stored):
    row_counts = {
        "emissions": 101,
        "flight_status": 100,
        "forecast_day": 3,
        "geo_timeseries": 0,
        "poi": 1,
    }
    preview = sources.source_preview(
        spark, stored(**{name: [{}] * n_rows for name, n_rows in row_counts.items()})
    )
    assert_rows(
        preview.select("source", "n_rows"), (row_counts | {"emissions": 100}).items()
    )


def test_coverage_counts_zip_codes_with_temperature_and_reports_stalest_forecast(spark):
    forecasts = [
        make_forecast("1", 2, 9, 60.0),
        make_forecast("1", 5, 9, 60.0),
        make_forecast("2", 3, 9, 60.0),
    ]
    forecasts += [make_forecast("3", 1, 9, None)]
    zip_codes = make_df(spark, "geo_id string, postal_code string", zip("aaab", "1234"))
    actual = weather.coverage(
        make_raw_df(spark, "forecast_day", forecasts),
        make_df(spark, "geo_id string", "abc"),
        zip_codes,
    )
    assert_rows(actual, [("a", 3, 2, june(3)), ("b", 1, 0, None), ("c", 0, 0, None)])


def test_airport_code_audit_groups_by_issue_type(spark):
    emissions = make_raw_df(
        spark,
        "emissions",
        [
            make_estimate(1, 1.0, 1, ("AAA", "aaa")),
            make_estimate(2, 1.0, 1, ("AAA", " AAA")),
        ],
    )
    status = make_raw_df(
        spark,
        "flight_status",
        [message(1, 1, None, (None, " ")), message(2, 2, None, ("ZZZ", None))],
    )
    assert_rows(
        quality.audit_airport_codes(
            emissions,
            status,
            make_df(spark, "iata string, city string", [("AAA", "Avon")]),
        ),
        [
            ("emissions", "clean", 1, 2),
            ("emissions", "repairable", 2, 2),
            ("flight_status", "missing", 2, 3),
            ("flight_status", "unlisted", 1, 1),
        ],
    )


def test_gold_row_is_stale_when_route_is_missing_from_source(spark, tmp_path):
    gold = declare_gold(spark, str(tmp_path), with_attractions=False)
    rows = [
        ("Avon", "AAA", 90.0),
        ("Avon", "BBB", 50.0),
        ("Brill", "CCC", 49.0),
        ("Cove", "DDD", None),
    ]
    gold.replace(
        make_df(
            spark,
            gold.schema.toDDL(),
            [
                (*key, 1.0, punctual_pct, 70.0, 1.0, 1.0, 1.0)
                for *key, punctual_pct in rows
            ],
        )
    )
    source_routes = make_df(
        spark, "arrival_city string, arrival_airport string", [("Avon", "AAA")]
    )
    stale = find_stale_rows(gold, source_routes, WITHOUT_ATTRACTIONS).select(
        "airport", "still_offered"
    )
    assert_rows(stale, [("BBB", True), ("CCC", False), ("DDD", False)])
