"""Monitoring queries for scheduled tasks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunward.plans import monitoring
from sunward.queries.defaults import RUN_LOG_AS_OF
from sunward.sources.raw import Sources


def run_history(
    spark: SparkSession, data_dir: str, as_of: datetime | None = RUN_LOG_AS_OF
) -> DataFrame:
    """Return the latest 100 runs from the day before `as_of` onward; `None` means now."""
    return monitoring.run_history(Sources(spark, data_dir)["run_log"], as_of)


def upcoming_runs(
    spark: SparkSession, data_dir: str, as_of: datetime | None = RUN_LOG_AS_OF
) -> DataFrame:
    """Return the seconds from `as_of` until each scheduled run; `None` means now."""
    return monitoring.get_upcoming_runs(Sources(spark, data_dir)["run_log"], as_of)


def task_graph_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each refresh led to a notification, and the end-to-end latency."""
    return monitoring.compute_refresh_outcomes(Sources(spark, data_dir)["run_log"])


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deployed task's streaks of consecutive failures and when they ended."""
    return monitoring.find_failure_streaks(Sources(spark, data_dir)["run_log"])


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task failure rates, queue times and run times per environment and day."""
    return monitoring.compute_task_reliability(Sources(spark, data_dir)["run_log"])


def stuck_runs(
    spark: SparkSession, data_dir: str, as_of: datetime | None = RUN_LOG_AS_OF
) -> DataFrame:
    """Find runs that have been overdue or executing for more than an hour at `as_of`; `None` means now."""
    return monitoring.find_stuck_runs(Sources(spark, data_dir)["run_log"], as_of)


def task_concurrency(
    spark: SparkSession, data_dir: str, as_of: datetime | None = RUN_LOG_AS_OF
) -> DataFrame:
    """Compute peak concurrent runs per environment and hour for capacity planning."""
    return monitoring.compute_peak_concurrency(
        Sources(spark, data_dir)["run_log"], as_of
    )
