"""Test itineraries, flight connections and temporal joins against hand-computed and pure Python results."""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from sunward.jobs.backfill import backfill, open_history_table
from sunward.operators.intervals import lookback_join
from sunward.plans import connections
from sunward.plans.datasets import Datasets
from sunward.queries import flights
from sunward.queries.expected import build_expected_sql
from sunward.sources.schemas import SCHEMAS
from sunward.sources.scratch import materialize
from tests.builders import make_arrow_table, make_df, june, message, make_raw_df
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    connect_duckdb,
    get_query_plan,
)


def flight(flight_id, route, departure, arrival, delay=0, state="InGate"):
    times = {
        "scheduled_departure": departure,
        "scheduled_arrival": arrival,
        "arrival_delay_minutes": delay,
    }
    return message(flight_id, flight_id, None, route, flight_state=state, **times)


def test_earliest_arrival_breaks_ties_by_fewest_legs(spark):
    timetable = [
        flight(1, "HA", june(2, 1), june(2, 2)),
        flight(2, "AB", june(2, 2, 45), june(2, 4)),
        flight(3, "HB", june(2, 1), june(2, 5)),
        flight(4, "BC", june(2, 9), june(2, 10)),
        flight(5, "AC", june(2, 2, 44), june(2, 3)),
        flight(6, "HC", june(2, 1), june(2, 2), state="Cancelled"),
        flight(7, "HD", june(1, 23), june(2, 1)),
        flight(8, "AH", june(2, 3), june(2, 4)),
    ]
    home_df = make_df(spark, "airport string", [("H",)])
    result_df = connections.earliest_arrivals(
        make_raw_df(spark, "flight_status", timetable), home_df, june(2)
    )
    assert_rows(
        result_df,
        [
            ("A", june(2, 2), 1, "1"),
            ("B", june(2, 4), 2, "1>2"),
            ("C", june(2, 10), 2, "3>4"),
        ],
    )


def test_earliest_arrivals_match_python_reference_on_sample_data(spark):
    conn = connect_duckdb(data_dir("sf0.01"))
    min_layover = timedelta(minutes=45)
    [(home_airport,)] = conn.sql(build_expected_sql("home_airport")).fetchall()
    valid_flights = conn.sql(f"""
        SELECT flight_id, departure_airport AS a, arrival_airport AS b, scheduled_departure, scheduled_arrival
        FROM ({build_expected_sql("newest_messages")})
        WHERE a <> b AND '' NOT IN (a, b) AND scheduled_arrival > scheduled_departure
          AND flight_state IS DISTINCT FROM 'Cancelled'""")
    timetable = {row[0]: row[1:] for row in valid_flights.fetchall()}
    earliest = {home_airport: (june(2) - min_layover, 0)}
    previous = {}
    legs = 0
    while earliest != previous:
        previous, legs = dict(earliest), legs + 1
        for src, dst, departure_time, arrival_time in timetable.values():
            if src in previous and departure_time >= previous[src][0] + min_layover:
                earliest[dst] = min(
                    earliest.get(dst, (arrival_time, legs)), (arrival_time, legs)
                )
    del earliest[home_airport]

    actual = flights.earliest_arrival_from_home(spark, data_dir("sf0.01")).collect()
    assert {
        airport: (arrival, n_legs) for airport, arrival, n_legs, _ in actual
    } == earliest
    for airport, arrival, n_legs, flight_ids in actual:
        journey = [timetable[int(flight_id)] for flight_id in flight_ids.split(">")]
        assert (journey[0][0], journey[-1][1], journey[-1][3], len(journey)) == (
            home_airport,
            airport,
            arrival,
            n_legs,
        )
        assert all(
            leg[1] == next_leg[0] and leg[3] + min_layover <= next_leg[2]
            for leg, next_leg in pairwise(journey)
        )


def test_classifies_connections_at_layover_boundaries(spark):
    inbound = [
        flight(1, "AV", june(2, 9), june(2, 10), delay=15),
        flight(2, "BV", june(2, 9), june(2, 10), delay=None),
        flight(3, "CV", june(2, 9), june(2, 10), state="Cancelled"),
    ]
    cases = [
        ("VX", 44, None),
        ("VX", 45, None),
        ("VX", 60, None),
        ("VA", 90, None),
        ("VX", 100, "Cancelled"),
    ]
    cases += [("VX", 240, None), ("VX", 241, None)]
    outbound = [
        flight(
            flight_id,
            route,
            june(2, 10) + timedelta(minutes=minutes),
            june(3),
            state=state,
        )
        for flight_id, (route, minutes, state) in enumerate(cases, 10)
    ]
    counts_df = connections.count_connection_outcomes(
        make_raw_df(spark, "flight_status", inbound + outbound)
    )
    assert_rows(
        counts_df,
        [
            ("A", "V", 4, 1, 0, 1, 2, 50.0),
            ("B", "V", 5, 1, 4, 0, 0, 0.0),
            ("C", "V", 5, 5, 0, 0, 0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("start", "hours"), [(june(2), 8), (june(2), 200), (datetime(1969, 12, 31, 20), 8)]
)
def test_connection_counts_match_pairwise_reference_on_dirty_data(
    spark, tmp_path, monkeypatch, start, hours
):
    # Split even this small input so that connections span multiple time ranges.
    monkeypatch.setattr(connections, "_MIN_STRETCH_ROWS", 1)
    rng = random.Random(hours)
    codes = ["V"] * 6 + ["A", "A", "B", "a", "", None]
    rows = []
    for flight_id in range(600):
        departure = start + timedelta(
            minutes=15 * rng.randrange(4 * hours), microseconds=rng.choice([0, 0, 1])
        )
        arrival = rng.choice([departure + timedelta(hours=1)] * 8 + [departure, None])
        delay = rng.choice([None, -15, 0, 15, 90, 195, 196, 10**6])
        state = rng.choice(["InGate", "Cancelled", None])
        row = flight(
            flight_id, rng.choices(codes, k=2), departure, arrival, delay, state
        )
        rows += [
            row | {"flight_id": rng.choice([flight_id] * 8 + [1, None])}
        ] * rng.choice([1, 1, 2])
    pq.write_table(
        make_arrow_table(SCHEMAS["flight_status"], rows),
        tmp_path / "flight_status.parquet",
    )
    counts_df = flights.missed_connections(spark, str(tmp_path))
    assert_matches_sql(
        counts_df, build_expected_sql("missed_connections"), str(tmp_path)
    )


def test_empty_input_returns_no_connections(spark):
    assert_rows(
        connections.count_connection_outcomes(make_raw_df(spark, "flight_status", [])),
        [],
    )


def test_connection_running_totals_shuffle_fewer_rows_than_input(spark):
    times = [june(1) + timedelta(minutes=10 * i) for i in range(3000)]
    rows = [
        flight(n, ["AV", "VB"][n % 2], time, time + timedelta(hours=1))
        for n, time in enumerate(times)
    ]
    with patch.object(
        connections, "totals_before", wraps=connections.totals_before
    ) as totals_spy:
        counts_df = connections.count_connection_outcomes(
            make_raw_df(spark, "flight_status", rows)
        )
    assert totals_spy.call_args.args[0].count() < len(rows) / 4
    n_pairs = sum(
        inbound + offset < len(rows)
        for inbound in range(0, 3000, 2)
        for offset in range(11, 31, 2)
    )
    assert_rows(counts_df, [("A", "V", n_pairs, 0, 0, 0, n_pairs, 100.0)])


def test_departures_without_matching_arrivals_are_preaggregated_for_running_totals(
    spark,
):
    outbound = [
        flight(n, ("HUB", f"A{n}"), june(2, 11), june(2, 12)) for n in range(200)
    ]
    inbound = flight(200, ("A0", "HUB"), june(2, 9), june(2, 10), delay=-20)
    dirty_rows = [
        inbound,
        inbound | {"flight_id": None},
        flight(201, (None, "HUB"), june(2, 9), june(2, 10)),
    ]
    with patch.object(
        connections, "totals_before", wraps=connections.totals_before
    ) as totals_spy:
        counts_df = connections.count_connection_outcomes(
            make_raw_df(spark, "flight_status", [*outbound, inbound, *dirty_rows])
        )
    assert totals_spy.call_args.args[0].where("via_airport = 'HUB'").count() == 1
    assert_rows(counts_df, [("A0", "HUB", 199, 0, 0, 0, 199, 100.0)])


def test_timeline_counts_require_one_shuffle(spark):
    timetable_df = materialize(
        connections._build_timetable(
            make_raw_df(spark, "flight_status", [flight(1, "AV", june(2), june(3))])
        )
    )
    timelines_df = connections._build_timelines(
        connections._build_flight_events(timetable_df),
        timedelta(hours=1),
        timedelta(hours=2),
    )
    assert (
        get_query_plan(connections._count_within_buckets(timelines_df)).count(
            "Exchange"
        )
        == 1
    )


def test_hub_timeline_is_distributed_across_partitions(spark):
    times = [june(1) + timedelta(minutes=i) for i in range(30_000)]
    rows = [
        flight(n, ("HUB", f"A{n % 500}"), time, time + timedelta(hours=1))
        for n, time in enumerate(times)
    ]
    events_df = connections._build_flight_events(
        connections._build_timetable(make_raw_df(spark, "flight_status", rows))
    )
    timelines_df = connections._build_timelines(
        events_df, connections.MIN_CONNECTION, connections.MAX_CONNECTION
    )
    partition_counts = (
        timelines_df.where("via_airport = 'HUB'")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < len(rows) / 2


def test_lookback_join_distributes_skewed_key_without_losing_matches(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            june(1) + timedelta(hours=rng.randrange(12)),
            n,
        )
        for n in range(300)
    ]
    events_df, history_df = (
        make_df(spark, f"key int, time timestamp_ntz, {name} int", rows)
        for name in ("event", "other")
    )
    lookback = timedelta(hours=5)
    joined_df = lookback_join(
        events_df, history_df, "key", "time", lookback, tile_rows=16
    )
    actual = joined_df.select("event", "other", spark_partition_id()).collect()
    expected = [
        (n, m)
        for k, t, n in rows
        for key, time, m in rows
        if k and k == key and t - lookback <= time <= t
    ]
    assert sorted(row[:2] for row in actual) == expected
    partition_ids = [partition_id for *_, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 4


@pytest.mark.parametrize("tile_rows", [2, 512])
def test_lookback_join_keeps_duplicates_and_drops_nulls_with_or_without_tiling(
    spark, tile_rows
):
    rows = [
        (1, june(1), 1),
        (1, june(1), 1),
        (1, june(2), 2),
        (1, june(3, 0, 0, 0, 1), 3),
    ]
    rows += [(1, None, 4), (None, june(1), 5)]
    events_df, history_df = (
        make_df(spark, f"key int, time timestamp_ntz, {name} int", rows)
        for name in ("event", "other")
    )
    joined_df = lookback_join(
        events_df, history_df, "key", "time", timedelta(days=1), tile_rows
    )
    assert_rows(
        joined_df.select("event", "other"),
        [(1, 1)] * 4 + [(2, 1)] * 2 + [(2, 2), (3, 3)],
    )
    assert_rows(
        lookback_join(
            events_df, history_df.limit(0), "key", "time", timedelta(days=1), tile_rows
        ),
        [],
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [(date(2025, 6, 11), date(2025, 6, 12)), (date(2020, 1, 1), date(2020, 2, 1))],
)
def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path, start, end):
    history = open_history_table(spark, str(tmp_path))
    datasets = Datasets.open(spark, data_dir("sf0.001"))
    stale_rows = [
        {"snapshot_date": day, "airport": "outdated"}
        for day in (start - timedelta(1), start, end)
    ]
    history.replace(make_df(spark, history.schema.toDDL(), stale_rows))
    unaffected_files = {
        file
        for file in history.read().inputFiles()
        if f"part={(start - date(1970, 1, 1)).days}/" not in file
    }
    backfill(history, datasets, start, end)
    assert len(unaffected_files) == 2 and unaffected_files <= set(
        history.read().inputFiles()
    )
    assert_rows(
        history.read().where("airport = 'outdated'").select("snapshot_date"),
        [(start - timedelta(1),), (end,)],
    )
