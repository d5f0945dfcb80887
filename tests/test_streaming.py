"""Tests for streaming jobs, covering restarts between input batches and replay of already applied batches."""

import json
import random
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sunward.sources.raw import Sources, read_feed_stream
from sunward.sources.scratch import ScratchDirectory
from sunward.streaming import destinations, flights, homes
from sunward.streaming.inbox import FEED_SCHEMAS, STREAMS, open_stream
from sunward.streaming.job import STATE_STORE_SETTINGS
from sunward.vocabulary import ATTRACTION_CATEGORIES, CO2_COLUMN, WEATHER_MEASURES
from tests.builders import (
    make_arrow_table,
    make_estimate,
    make_forecast,
    make_df,
    june,
    message,
)
from tests.comparison import assert_rows, get_query_plan


class StreamingJobHarness:
    """Test harness that writes input files for a streaming job and runs it."""

    def __init__(self, spark, folder, job_factory, feeds, **job_kwargs):
        self.spark = spark
        self.folder = folder
        self.build = job_factory
        self.feeds = feeds
        self.parameters = job_kwargs
        for feed in feeds:
            (folder / feed).mkdir()

    def run(self):
        streams = [
            read_feed_stream(self.spark, str(self.folder / feed), FEED_SCHEMAS[feed])
            for feed in self.feeds
        ]
        job = self.build(*streams, folder=str(self.folder / "job"), **self.parameters)
        job.run_once()
        return job.read()

    def deliver(self, *rows_per_feed):
        for feed, rows in zip(self.feeds, rows_per_feed, strict=True):
            pq.write_table(
                make_arrow_table(FEED_SCHEMAS[feed], rows),
                self.folder / feed / f"{uuid.uuid4().hex}.parquet",
            )
        return self.run()

    def damage(self, table_name):
        """Corrupt all of the table's existing Parquet files so that any batch reading them fails."""
        files = list((self.folder / "job" / table_name).rglob("*.parquet"))
        assert files
        for file in files:
            file.write_bytes(b"unreadable")

    def undo_last_write(self, table_name):
        """Delete the table's latest _SUCCESS marker to simulate a crash during the write."""
        markers = (self.folder / "job" / table_name).glob("load_id=*/_SUCCESS")
        max(
            markers, key=lambda marker: int(marker.parent.name.removeprefix("load_id="))
        ).unlink()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash after the table writes but before the checkpoint commit."""
        for commits_dir in (self.folder / "job/checkpoint").rglob("commits"):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
        return self.run()


@pytest.fixture
def rig(spark, tmp_path):
    return lambda job_factory, *feeds, **job_kwargs: StreamingJobHarness(
        spark, tmp_path, job_factory, feeds, **job_kwargs
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans[path] = get_query_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_latest_route_snapshot_replaces_entire_row(rig):
    def make_snapshot(arrival_airport, city, day):
        return "AAA", arrival_airport, city, float(day), 50.0, june(day).date()

    harness = rig(destinations.route_snapshots, "route_snapshots")
    harness.deliver(
        [
            make_snapshot("BBB", "Brill", 1),
            make_snapshot("BBB", "Brill", 2),
            make_snapshot("CCC", "Cañon", 2),
        ]
    )
    expected = [make_snapshot("BBB", None, 3), make_snapshot("CCC", "Cañon", 2)]
    assert_rows(
        harness.deliver(
            [make_snapshot("BBB", None, 3), make_snapshot("CCC", "Stale", 1)]
        ),
        expected,
    )
    assert_rows(harness.repeat_last_batch(), expected)


def test_vacation_spots_require_both_feeds_and_aggregate_across_batches(spark, rig):
    measure_fields = [f"{name} double" for name in WEATHER_MEASURES] + [
        f"{name} bigint" for name in ATTRACTION_CATEGORIES
    ]
    airports_df = make_df(
        spark,
        f"iata string, city string, geo_id string, {', '.join(measure_fields)}",
        [{"iata": "BBB"}],
    )
    harness = rig(
        destinations.vacation_spots,
        "emissions",
        "flight_status",
        destinations=airports_df,
    )
    assert_rows(
        harness.deliver([make_estimate(1, 10.0, 100)] * 2, [message(1, 1, None)]), []
    )
    harness.deliver(
        [make_estimate(2, 40.0, 100)],
        [message(2, 1, "Early"), message(3, 2, "Delayed")],
    )
    assert_rows(
        harness.repeat_last_batch().select("airport", CO2_COLUMN, "punctual_pct"),
        [("BBB", 200.0, 50.0)],
    )


def test_city_weather_uses_latest_issued_forecast_regardless_of_arrival_order(
    spark, rig
):
    cities_df = make_df(spark, "geo_id string", [("a",), ("b",)])
    postal_codes_df = make_df(
        spark,
        "geo_id string, postal_code string, weight bigint",
        zip("aab", "123", [1, 1, 1]),
    )
    harness = rig(
        destinations.city_weather,
        "forecast_day",
        cities=cities_df,
        postal_codes=postal_codes_df,
    )
    forecasts = [("1", 5, 60.0), ("1", 6, 60.0), ("2", 5, 80.0), ("3", 5, 1.0)]
    harness.deliver(
        [
            make_forecast(postal_code, 2, day, temperature)
            for postal_code, day, temperature in forecasts
        ]
    )
    harness.deliver(
        [
            make_forecast("1", 3, 5, 100.0),
            make_forecast("1", 1, 6, 0.0),
            make_forecast(None, 3, 5, 0.0),
        ]
    )
    assert_rows(
        harness.repeat_last_batch().select("geo_id", "avg_temperature_air_f"),
        [("a", 80.0), ("b", 1.0)],
    )


def test_corrections_update_retract_and_reroute_flights(rig):
    harness = rig(flights.corrected_punctuality, "flight_status")
    assert_rows(harness.deliver([message(0, None, "Early")]), [])
    first_batch = [message(1, 1, "Delayed"), message(2, 2, "Early", ("AAA", "CCC"))]
    first_batch += [message(3, 3, "Early"), message(4, 4, "Early")]
    assert_rows(
        harness.deliver(first_batch),
        [("AAA", "BBB", 3, 200 / 3), ("AAA", "CCC", 1, 100.0)],
    )
    updated = message(5, 1, "OnTime")
    rerouted = message(6, 2, "Delayed")
    retracted = message(7, 3, None)
    stale = message(8, 4, "Delayed", updated_at=june(9))
    expected = [("AAA", "BBB", 3, 200 / 3)]
    assert_rows(
        harness.deliver(
            [updated, rerouted, rerouted, retracted, stale, first_batch[3]]
        ),
        expected,
    )
    harness.undo_last_write("flights")
    assert_rows(harness.repeat_last_batch(), expected)


def test_corrections_are_resolved_once_without_join_or_batch_staging(
    rig, written_plans
):
    harness = rig(flights.corrected_punctuality, "flight_status")
    harness.deliver([message(1, 1, "Delayed")])
    written_plans.clear()
    assert_rows(harness.deliver([message(2, 1, "Early")]), [("AAA", "BBB", 1, 100.0)])
    plans = "".join(written_plans.values())
    assert (len(written_plans), plans.count("partial_max"), plans.count("Join")) == (
        2,
        1,
        0,
    )


def test_route_totals_recover_from_crash_between_writes_with_nulls_and_duplicates(rig):
    harness = rig(flights.corrected_punctuality, "flight_status")
    first_batch = [
        message(1, 1, "Early", updated_at=None),
        message(2, 2, "Early", (None, "BBB")),
        message(3, None, "Early"),
    ]
    second_batch = [
        message(4, 1, "Early", ("AAA", None)),
        message(5, 2, "Delayed", ("", "BBB")),
    ]
    second_batch += [message(5, 2, "Early", ("", "BBB"))]
    for rows, expected in (first_batch, [("AAA", "BBB", 1, 100.0)]), (
        second_batch,
        [("", "BBB", 1, 100.0)],
    ):
        assert_rows(harness.deliver(rows * 2), expected)
        harness.undo_last_write("routes")
        assert_rows(harness.repeat_last_batch(), expected)
    assert_rows(harness.deliver([]), expected)


def test_daily_emissions_deduplicates_estimates_regardless_of_lateness(spark, rig):
    harness = rig(flights.daily_emissions, "emissions")
    later_estimate = make_estimate(2, 20.0, 100, received_at=june(30))
    harness.deliver(
        [make_estimate(1, 10.0, 100)] * 2 + [later_estimate, make_estimate(3, 1.0, 0)]
    )
    expected = [("AAA", june(10).date(), 3, 300.0)]
    assert_rows(
        harness.deliver([make_estimate(1, 10.0, 100), make_estimate(4, 60.0, 100)]),
        expected,
    )
    harness.undo_last_write("seen")
    assert_rows(harness.repeat_last_batch(), expected)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_late_messages_trigger_and_retract_alerts(rig):
    harness = rig(flights.delay_alerts, "flight_status")
    delayed = message(1, 1, "Delayed", updated_at=june(10, 6))
    assert_rows(
        harness.deliver([delayed] * 4 + [message(2, 2, "Early", updated_at=june(29))]),
        [],
    )
    window_starts = [june(9, 12), june(9, 18), june(10), june(10, 6)]
    assert_rows(
        harness.deliver([delayed]), [("BBB", start, 5, 0.0) for start in window_starts]
    )
    before_last_window = message(3, 3, "Early", updated_at=june(10, 5, 59, 59, 999_999))
    assert_rows(
        harness.deliver([before_last_window] * 5), [("BBB", june(10, 6), 5, 0.0)]
    )


def test_message_is_late_only_when_lag_exceeds_one_day(rig, tmp_path):
    harness = rig(flights.route_late_messages, "flight_status")
    on_time = message(1, 1, None, received_at=june(11))
    late = message(2, None, None, received_at=june(11, 0, 0, 0, 1))
    assert_rows(
        flights.count_daily_arrivals(harness.deliver([on_time])),
        [("main", june(10).date(), 1, 1)],
    )
    harness.deliver([on_time, late])
    expected = [("main", june(10).date(), 2, 1), ("late", june(10).date(), 1, 1)]
    assert_rows(flights.count_daily_arrivals(harness.repeat_last_batch()), expected)
    assert (tmp_path / "job/main/event_date=2025-06-10").is_dir()


def test_arrivals_join_estimates_from_previous_three_days_exactly_once(rig):
    def make_estimate_at(estimate_id, received_at, flight_id=1):
        return make_estimate(
            estimate_id, 10.0, 100, flight_id=flight_id, received_at=received_at
        )

    one_microsecond = timedelta(microseconds=1)
    harness = rig(flights.match_arrivals, "flight_status", "emissions")
    assert_rows(harness.deliver([], []), [])
    harness.deliver(
        [],
        [
            make_estimate_at(1, june(7) - one_microsecond),
            make_estimate_at(2, june(7)),
            make_estimate_at(3, june(9), None),
        ],
    )
    arrival = message(1, 1, "Early")
    unmatched_messages = [
        message(2, 1, None, flight_state="InAir"),
        message(3, None, "Early"),
    ]
    assert_rows(
        harness.deliver([arrival, arrival, *unmatched_messages], []),
        [(1, 2, 1, "Early", 100.0)],
    )
    harness.deliver(
        [arrival],
        [
            make_estimate_at(2, june(7)),
            make_estimate_at(4, june(10)),
            make_estimate_at(5, june(10) + one_microsecond),
        ],
    )
    assert_rows(
        harness.repeat_last_batch(),
        [(1, 2, 1, "Early", 100.0), (1, 4, 1, "Early", 100.0)],
    )


@pytest.mark.parametrize("hot_rows", [0, 1500])
def test_arrivals_join_exactly_once_with_out_of_order_rows_duplicates_and_nulls(
    rig, hot_rows
):
    rng = random.Random(0)

    def random_timestamp():
        return june(5) + timedelta(
            hours=12 * rng.randrange(16), microseconds=rng.choice([0, 1])
        )

    def make_batches_with_duplicates(rows):
        rows = rng.sample(rows + rows[::3], len(rows + rows[::3]))
        return rows[0::3], rows[1::3], rows[2::3]

    flight_ids = [None, *range(9)] * 6
    arrivals = [
        message(status_id, flight_id, None, received_at=random_timestamp())
        for status_id, flight_id in enumerate(flight_ids + [1] * hot_rows)
    ]
    estimates = [
        make_estimate(
            estimate_id, 1.0, 0, flight_id=flight_id, received_at=random_timestamp()
        )
        for estimate_id, flight_id in enumerate(flight_ids)
    ]
    expected = [
        (
            arrival["status_id"],
            estimate["estimate_id"],
            estimate["flight_id"],
            None,
            None,
        )
        for arrival in arrivals
        for estimate in estimates
        if estimate["flight_id"] is not None
        and estimate["flight_id"] == arrival["flight_id"]
        if timedelta(0)
        <= arrival["received_at"] - estimate["received_at"]
        <= timedelta(hours=72)
    ]
    harness = rig(flights.match_arrivals, "flight_status", "emissions")
    for batch in zip(
        make_batches_with_duplicates(arrivals), make_batches_with_duplicates(estimates)
    ):
        harness.deliver(*batch)
    harness.undo_last_write("events")
    assert_rows(harness.repeat_last_batch(), expected)


def test_new_and_existing_arrivals_match_in_single_join_without_batch_staging(
    rig, written_plans
):
    harness = rig(flights.match_arrivals, "flight_status", "emissions")
    harness.deliver(
        [message(1, 1, "Early")], [make_estimate(1, 10.0, 100, flight_id=1)]
    )
    written_plans.clear()
    matched_df = harness.deliver(
        [message(2, 1, "Early")], [make_estimate(2, 10.0, 100, flight_id=1)]
    )
    assert_rows(
        matched_df.select("status_id", "estimate_id"), [(1, 1), (1, 2), (2, 1), (2, 2)]
    )
    [join_plan] = [
        plan for folder, plan in written_plans.items() if "/pairs/" in folder
    ]
    assert (join_plan.count("FileScan"), join_plan.count("Join")) == (2, 1)
    assert not any("sunward-batch" in folder for folder in written_plans)


def test_new_rows_are_staged_separately_by_feed_and_join_window_overlap_with_stored_dates(
    rig, monkeypatch
):
    harness = rig(flights.match_arrivals, "flight_status", "emissions")
    harness.deliver([], [make_estimate(1, 10.0, 100, flight_id=1)])
    staged_files = []
    original_read_all = ScratchDirectory.read_all

    def read_all_spy(scratch, schema):
        staged_df = original_read_all(scratch, schema)
        file_groups_df = staged_df.where("is_new").selectExpr(
            "_metadata.file_path", "status_id IS NULL", "day(received_at)"
        )
        staged_files.extend(
            row.file_path for row in file_groups_df.distinct().collect()
        )
        return staged_df

    monkeypatch.setattr(ScratchDirectory, "read_all", read_all_spy)
    events = [(2, 1, june(12)), (3, 1, june(13)), (4, None, june(12))] * 2
    arrivals = [
        message(status_id, flight_id, None, received_at=received_at)
        for status_id, flight_id, received_at in events
    ]
    estimates = [
        make_estimate(
            estimate_id, None, 0, flight_id=flight_id, received_at=received_at
        )
        for estimate_id, flight_id, received_at in events
    ]
    matched_df = harness.deliver(arrivals, estimates)
    assert_rows(
        matched_df.select("status_id", "estimate_id"), [(2, 1), (2, 2), (3, 2), (3, 3)]
    )
    assert len(staged_files) == len(set(staged_files)) == 4


def test_late_upload_splits_validity_period_and_invalid_uploads_are_quarantined(
    spark, rig, tmp_path
):
    def make_upload(day, airport, recipient="a"):
        return day, recipient, june(day), json.dumps({"airport": airport})

    harness = rig(homes.home_history, "home_documents")
    initial_history_df = harness.deliver(
        [make_upload(2, "AAA"), make_upload(5, "AAA"), make_upload(6, "CCC", "b")]
    )
    other_traveler = (6, "b", "CCC", june(6), None)
    assert_rows(initial_history_df, [(2, "a", "AAA", june(2), None), other_traveler])
    # Synthetic invalid uploads: truncated JSON, a numeric airport code and a null recipient.
    invalid_uploads = [
        (7, "a", june(7), '{"airport": "DD'),
        make_upload(8, 404),
        make_upload(9, "DDD", None),
    ]
    harness.deliver([make_upload(3, "BBB"), make_upload(1, "AAA"), *invalid_uploads])
    expected_periods = [
        (1, "a", "AAA", june(1), june(3)),
        (3, "a", "BBB", june(3), june(5)),
        (5, "a", "AAA", june(5), None),
    ]
    assert_rows(harness.repeat_last_batch(), [*expected_periods, other_traveler])
    assert_rows(
        homes.open_quarantine_table(spark, str(tmp_path / "job")).read().drop("status"),
        invalid_uploads,
    )


def test_corrected_punctuality_prunes_unaffected_flight_partitions(rig):
    harness = rig(flights.corrected_punctuality, "flight_status", ids_per_part=10)
    harness.deliver([message(1, 15, "Delayed")])
    harness.damage("flights")
    assert_rows(
        harness.deliver([message(2, 1, "Early"), message(3, 29, None)]),
        [("AAA", "BBB", 2, 50.0)],
    )


def test_daily_emissions_prunes_unaffected_estimate_partitions(rig):
    harness = rig(flights.daily_emissions, "emissions", ids_per_part=10)
    harness.deliver([make_estimate(15, 10.0, 100)])
    harness.damage("seen")
    assert_rows(
        harness.deliver([make_estimate(25, 30.0, 100)]),
        [("AAA", june(10).date(), 2, 200.0)],
    )


def test_match_arrivals_prunes_date_partitions_outside_join_window(rig):
    harness = rig(flights.match_arrivals, "flight_status", "emissions")
    harness.deliver([], [make_estimate(1, 10.0, 100, flight_id=1, received_at=june(5))])
    harness.damage("events")
    matched_df = harness.deliver(
        [message(1, 1, "Early")], [make_estimate(2, 20.0, 100, flight_id=1)]
    )
    assert_rows(matched_df, [(1, 2, 1, "Early", 200.0)])


def test_city_weather_prunes_unaffected_city_buckets(spark, rig):
    cities_df = make_df(spark, "geo_id string", [("a",), ("b",)])
    postal_codes_df = make_df(
        spark,
        "geo_id string, postal_code string, weight bigint",
        [("a", "1", 1), ("b", "2", 1)],
    )
    harness = rig(
        destinations.city_weather,
        "forecast_day",
        cities=cities_df,
        postal_codes=postal_codes_df,
        buckets=1000,
    )
    harness.deliver([make_forecast("1", 2, 5, 60.0)])
    harness.damage("latest")
    harness.damage("weather")
    assert len(harness.deliver([make_forecast("2", 2, 5, 70.0)]).inputFiles()) == 2


def test_home_history_prunes_unaffected_traveler_buckets(rig):
    harness = rig(homes.home_history, "home_documents", buckets=1000)
    harness.deliver([(1, "a", june(1), '{"airport": "AAA"}')])
    harness.damage("uploads")
    harness.damage("history")
    assert (
        len(harness.deliver([(2, "b", june(2), '{"airport": "BBB"}')]).inputFiles())
        == 2
    )


def test_job_runs_with_processing_time_trigger(spark, tmp_path):
    [feed] = STREAMS["route_snapshots"][1]
    row = ("AAA", "BBB", None, 1.0, 2.0, june(1).date())
    (tmp_path / feed).mkdir()
    pq.write_table(
        make_arrow_table(FEED_SCHEMAS[feed], [row]), tmp_path / feed / "first.parquet"
    )
    job = open_stream(
        "route_snapshots",
        Sources(spark, "unused"),
        str(tmp_path),
        str(tmp_path / "job"),
    )
    [query] = job.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [row])
