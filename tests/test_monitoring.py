from datetime import UTC, datetime, timedelta

import pytest

from sunward.plans import monitoring
from tests.builders import june, make_raw_df
from tests.comparison import assert_rows


def run(run_id, state, scheduled_time, **overrides):
    defaults = {"deployment_id": 1, "environment": "prod", "name": "task"}
    return {
        "run_id": run_id,
        "state": state,
        "scheduled_time": scheduled_time,
        **defaults,
        **overrides,
    }


def test_upcoming_runs_floor_to_seconds_including_overdue_runs(spark):
    offsets = {1: 90.9, 2: -30, 3: -0.1}
    rows = [
        run(run_id, "SCHEDULED", june(2) + timedelta(seconds=offset))
        for run_id, offset in offsets.items()
    ]
    upcoming = monitoring.get_upcoming_runs(
        make_raw_df(spark, "run_log", [*rows, run(4, "SUCCEEDED", june(3))]), june(2)
    )
    assert upcoming.select("run_id", "next_run").collect() == [
        (2, -30),
        (3, -1),
        (1, 90),
    ]


def test_run_history_has_inclusive_one_day_lookback_and_no_upper_bound(spark):
    timestamps = [june(1) - timedelta(microseconds=1), june(1), june(9), june(9)]
    run_log = make_raw_df(
        spark,
        "run_log",
        [run(run_id, "FAILED", ts) for run_id, ts in enumerate(timestamps)],
    )
    assert_rows(
        monitoring.run_history(run_log, june(2)).select("position", "run_id"),
        [(1, 3), (2, 2), (3, 1)],
    )


def test_report_time_defaults_to_now(spark):
    now = datetime.now(UTC).replace(tzinfo=None)
    offsets = {1: timedelta(hours=1), 2: timedelta(hours=-25)}
    run_log = make_raw_df(
        spark,
        "run_log",
        [run(run_id, "SCHEDULED", now + offset) for run_id, offset in offsets.items()],
    )
    assert monitoring.get_upcoming_runs(run_log).where(
        "run_id = 1"
    ).first().next_run == pytest.approx(3600, abs=300)
    assert_rows(monitoring.run_history(run_log).select("run_id"), [(1,)])
    assert_rows(monitoring.find_stuck_runs(run_log).select("run_id"), [(2,)])


def test_back_to_back_runs_are_not_concurrent(spark):
    intervals = [
        (june(1, 0, 10), june(1, 3)),
        (june(1, 0, 20), june(1, 1, 30)),
        (june(1, 1, 30), june(1, 1, 40)),
    ]
    rows = [
        run(n, "FAILED", start, started_time=start, completed_time=end)
        for n, (start, end) in enumerate(intervals)
    ]
    actual = monitoring.compute_peak_concurrency(
        make_raw_df(spark, "run_log", rows)
    ).drop("environment")
    assert_rows(actual, [(june(1, 0), 2, 2), (june(1, 1), 1, 2), (june(1, 2), 0, 1)])


def test_in_progress_run_counts_in_every_hour_until_report_time(spark):
    rows = [
        run(1, "EXECUTING", june(1), started_time=june(1, 0, 50)),
        run(
            2,
            "SUCCEEDED",
            june(1),
            started_time=june(1, 2, 5),
            completed_time=june(1, 2, 10),
        ),
        run(3, "SCHEDULED", june(1)),
    ]
    actual = monitoring.compute_peak_concurrency(
        make_raw_df(spark, "run_log", rows), june(1, 4, 30)
    ).drop("environment")
    hourly_counts = [(1, 1), (0, 1), (1, 2), (0, 1), (0, 1)]
    assert_rows(
        actual, [(june(1, hour), *counts) for hour, counts in enumerate(hourly_counts)]
    )
