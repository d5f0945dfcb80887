"""Monitoring reports on the refresh and notification run log of a single deployment or of its scheduler."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from sunward.functions.measures import percent_true
from sunward.functions.time import (
    epoch_seconds,
    seconds_between,
    start_of_hour,
    timestamp,
    utc_now,
)
from sunward.operators.joins import skew_join
from sunward.operators.ranking import exact_median
from sunward.operators.sequences import runs
from sunward.vocabulary import NOTIFICATION_TASK, REFRESH_TASK

# Values of the run log's `state` column.
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SCHEDULED = "SCHEDULED"
EXECUTING = "EXECUTING"

_HOUR = timedelta(hours=1)


def _resolve_as_of(as_of: datetime | None) -> Column:
    return utc_now() if as_of is None else timestamp(as_of)


def _filter_completed_runs(run_log: DataFrame) -> DataFrame:
    return run_log.where(col("state").isin(SUCCEEDED, FAILED))


def run_history(
    run_log: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(days=1),
    n: int = 100,
) -> DataFrame:
    """Return the latest `n` runs scheduled at or after `as_of - lookback`. `as_of` defaults to now."""
    newest_first = [desc("scheduled_time"), desc("run_id")]
    recent_runs = run_log.where(
        col("scheduled_time") >= _resolve_as_of(as_of) - lit(lookback)
    )
    position = row_number().over(Window.orderBy(*newest_first)).alias("position")
    return (
        recent_runs.orderBy(*newest_first)
        .limit(n)
        .select("run_id", position, *run_log.drop("run_id").columns)
    )


def get_upcoming_runs(run_log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return scheduled runs, earliest first, with the seconds until each is due (negative if overdue).

    `as_of` defaults to now.
    """
    seconds_until_run = epoch_seconds(col("scheduled_time")) - epoch_seconds(
        _resolve_as_of(as_of)
    )
    scheduled_runs = run_log.where(col("state") == SCHEDULED).orderBy(
        "scheduled_time", "run_id"
    )
    return scheduled_runs.select(
        "run_id", seconds_until_run.alias("next_run"), "scheduled_time", "name", "state"
    )


def compute_refresh_outcomes(run_log: DataFrame) -> DataFrame:
    """Return each refresh's notification outcome and the latency in seconds to its first successful notification."""
    succeeded = col("state") == SUCCEEDED
    notifications = (
        run_log.where(col("name") == NOTIFICATION_TASK)
        .groupBy(col("predecessor_run_id").alias("run_id"))
        .agg(
            bool_or(succeeded).alias("sent"),
            F.min(when(succeeded, col("completed_time"))).alias("sent_at"),
        )
    )
    outcome = (
        when(~succeeded, "not_refreshed")
        .when(col("sent"), "notified")
        .when(isnull("sent"), "notification_missing")
        .otherwise("notification_unsuccessful")
    )
    total_seconds = when(
        succeeded, seconds_between(col("scheduled_time"), col("sent_at"))
    )
    return (
        run_log.where(col("name") == REFRESH_TASK)
        .join(notifications, "run_id", "left")
        .select(
            "run_id",
            "deployment_id",
            "scheduled_time",
            outcome.alias("outcome"),
            total_seconds.alias("total_seconds"),
        )
    )


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per deployment and task, with the recovery time if there is one."""
    streaks = runs(
        _filter_completed_runs(run_log),
        ["deployment_id", "name"],
        "scheduled_time",
        "run_id",
        "state",
    )
    return streaks.where(col("state") == FAILED).select(
        col("first.run_id").alias("first_run_id"),
        "deployment_id",
        "name",
        col("first.scheduled_time").alias("first_failed_at"),
        col("last.scheduled_time").alias("last_failed_at"),
        col("length").alias("n_failures"),
        col("next.scheduled_time").alias("recovered_at"),
    )


def compute_task_reliability(run_log: DataFrame) -> DataFrame:
    """Compute failure rate, wait time and duration per environment, task and day."""
    group_keys = ["environment", "name", "run_date"]
    run_timings = _filter_completed_runs(run_log).withColumns(
        {
            "run_date": col("scheduled_time").cast("date"),
            "wait": seconds_between(col("scheduled_time"), col("started_time")),
            "duration": seconds_between(col("started_time"), col("completed_time")),
        }
    )
    summary = run_timings.groupBy(*group_keys).agg(
        count("*").alias("n_runs"),
        count_distinct("deployment_id").alias("n_deployments"),
        percent_true(col("state") == FAILED).alias("failed_pct"),
        avg("wait").alias("mean_wait_seconds"),
        F.max("duration").alias("max_seconds"),
    )
    return summary.join(
        exact_median(run_timings, group_keys, "duration", "median_seconds"),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "n_runs",
        "n_deployments",
        "failed_pct",
        "mean_wait_seconds",
        "median_seconds",
        "max_seconds",
    )


def find_stuck_runs(
    run_log: DataFrame,
    as_of: datetime | None = None,
    timeout: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find runs that have been overdue or executing for longer than `timeout`, with their task's last success time."""
    task_keys = ["deployment_id", "name"]
    successes_by_task = run_log.where(col("state") == SUCCEEDED).groupBy(*task_keys)
    waiting_seconds = seconds_between(
        coalesce("started_time", "scheduled_time"), _resolve_as_of(as_of)
    )
    stuck_runs = run_log.where(
        col("state").isin(SCHEDULED, EXECUTING)
        & (waiting_seconds > timeout.total_seconds())
    )
    return skew_join(
        stuck_runs,
        successes_by_task.agg(F.max("completed_time").alias("last_success_at")),
        task_keys,
        "left",
    ).select(
        "run_id",
        *task_keys,
        "state",
        waiting_seconds.alias("waiting_seconds"),
        "last_success_at",
    )


def compute_peak_concurrency(
    run_log: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the peak number of concurrent runs per environment and hour, omitting idle hours.

    Runs that are still executing count until `as_of`, which defaults to now. A running sum of start (+1)
    and end (-1) events tracks changes within each hour, and a running sum of the hourly net changes gives
    the number of runs carried over into the next hour.
    """
    start = col("started_time")
    end = coalesce(
        "completed_time", when(col("state") == EXECUTING, _resolve_as_of(as_of))
    )
    events = [
        struct(event_time.alias("at"), lit(delta).alias("step"))
        for event_time, delta in ((start, 1), (end, -1))
    ]
    hourly_changes = (
        run_log.where(start < end)
        .select("environment", inline(array(*events)))
        .groupBy("environment", start_of_hour(col("at")).alias("hour"), "at")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("n_started"))
        .withColumn(
            "rise",
            F.sum("step").over(Window.partitionBy("environment", "hour").orderBy("at")),
        )
        .groupBy("environment", "hour")
        .agg(
            F.sum("n_started").alias("n_started"),
            F.sum("step").alias("net"),
            # The carried-over concurrency can also be the peak, unless it changes exactly on the hour boundary.
            greatest(F.max("rise"), when(F.min("at") > col("hour"), 0)).alias("rise"),
        )
    )
    environment_window = Window.partitionBy("environment").orderBy("hour")
    hours_until_next = (
        seconds_between(col("hour"), lead("hour").over(environment_window))
        / _HOUR.total_seconds()
    )
    hours_covered = when(col("carried") > 0, col("until_next").cast("int")).otherwise(1)
    hour_offset = col("later")
    carryover = col("carried")
    return (
        hourly_changes.withColumns(
            {
                "carried": F.sum("net").over(environment_window),
                "until_next": hours_until_next,
            }
        )
        .withColumn("later", explode(sequence(lit(0), hours_covered - 1)))
        .select(
            "environment",
            (col("hour") + hour_offset * lit(_HOUR)).alias("hour"),
            when(hour_offset == 0, col("n_started")).otherwise(0).alias("n_started"),
            when(hour_offset == 0, carryover - col("net") + col("rise"))
            .otherwise(carryover)
            .alias("peak_running"),
        )
        .where(col("peak_running") > 0)
    )
