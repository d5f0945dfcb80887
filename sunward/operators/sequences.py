"""Operators over time-ordered rows within each key.

A window partitioned only by key would sort all rows of a hot key in one task. To avoid this skew,
these operators partition by key and hour, then combine the hours using one or two boundary rows from each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from sunward.functions.logic import all_not_null
from sunward.functions.time import epoch_hours


def runs(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value_col` into one row per run (gaps and islands).

    The result has the keys, the value, the run `length` and three (time, tiebreak) structs: `first`
    and `last` for the run's boundaries, and `next` for the following row, or null if there is none.
    """
    sort_key = struct(time_col, tiebreak_col)
    single_row_segments = df.select(
        *keys,
        value_col,
        epoch_hours(col(time_col)).alias("_hour"),
        sort_key.alias("first"),
        sort_key.alias("last"),
        when(lit(False), sort_key).alias("next"),
        lit(1).alias("length"),
    )
    hourly_runs = _merge_adjacent_segments(
        single_row_segments, [*keys, "_hour"], value_col
    )
    # Only an hour's first and last runs can extend into another hour, so only they share a partition across hours.
    is_interior = (col("_run") > 1) & col("next").isNotNull()
    regrouped_runs = hourly_runs.withColumn("_hour", when(is_interior, col("_hour")))
    return _merge_adjacent_segments(regrouped_runs, [*keys, "_hour"], value_col).drop(
        "_hour", "_run"
    )


def _merge_adjacent_segments(
    segments: DataFrame, partition_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge consecutive segments that have the same value and no rows between them."""
    window = Window.partitionBy(*partition_cols).orderBy("first")
    continues_run = lag(col("next").isNull(), 1, False).over(window) & lag(
        value_col
    ).over(window).eqNullSafe(col(value_col))
    next_start = coalesce("next", lead("first").over(window))
    return (
        segments.withColumns({"_starts": ~continues_run, "_following": next_start})
        .withColumn(
            "_run",
            count_if("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "_run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("_following", "first").alias("next"),
            F.sum("length").alias("length"),
        )
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Both inputs must have the `keys` and `time_col` columns, with at most one version per key and timestamp.
    The inputs are unioned and sorted rather than joined, so the rows processed grow linearly with input size.
    """
    payload_cols = [name for name in versions.columns if name not in (*keys, time_col)]
    hour = epoch_hours(col(time_col)).alias("_hour")
    bucketed_versions = versions.where(all_not_null(*keys, time_col)).select(
        *keys, time_col, hour, struct(*payload_cols).alias("_version")
    )
    bucketed_events = events.select("*", hour)

    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_versions = (
        bucketed_versions.unionByName(
            bucketed_events.select(*keys, "_hour"), allowMissingColumns=True
        )
        .groupBy(*keys, "_hour")
        .agg(max_by("_version", time_col).alias("_version"))
        .withColumn(
            "_version", last("_version", ignorenulls=True).over(prior_hours_window)
        )
    )

    # Hour-start versions have a null timestamp, so they sort first in their hour. On ties, versions precede events.
    timeline = bucketed_events.withColumn("_is_event", lit(True))
    for version_df in (bucketed_versions, hour_start_versions):
        timeline = timeline.unionByName(
            version_df.withColumn("_is_event", lit(False)), allowMissingColumns=True
        )
    forward_fill_window = (
        Window.partitionBy(*keys, "_hour")
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_version", last("_version", ignorenulls=True).over(forward_fill_window)
        )
        .where("_is_event")
        .select(*events.columns, "_version.*")
    )
