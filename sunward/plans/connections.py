"""Earliest arrivals and connection outcomes, based on the schedules of individual flights."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    make_dt_interval,
    posexplode,
    size,
    stack,
    when,
    zeroifnull,
)

from sunward.functions.logic import all_not_null, holds
from sunward.functions.measures import percent
from sunward.functions.time import epoch_periods, timestamp
from sunward.operators import graph
from sunward.operators.prefix_sums import totals_before
from sunward.plans.flights import newest_messages
from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import materialize, compute_aggregates
from sunward.vocabulary import CANCELLED, ROUTE_KEYS

MIN_CONNECTION = timedelta(minutes=45)
MAX_CONNECTION = timedelta(minutes=240)

# Maps each connection count to the type of departure it counts.
_COUNTS = {
    "n_connections": "scheduled",
    "n_unknown": "flown",
    "n_missed": "flown",
    "n_made": "flown",
}
# Timeline marker types, in tiebreak order for equal timestamps.
_OPENS, _READY, _CLOSES, _LEAVES = range(4)
_TICK = timedelta(microseconds=1)
_TIME_BUCKET_KEYS = ("via_airport", "stretch")
_TIME_BUCKETS_PER_TASK = 8
# Minimum target rows per time bucket. Splitting further is not worthwhile, regardless of the task count.
_MIN_STRETCH_ROWS = 4096


def _build_timetable(flight_status: DataFrame) -> DataFrame:
    """Return flights whose latest message has two distinct airports and a scheduled arrival after departure."""
    timetable_cols = (
        *ROUTE_KEYS,
        "scheduled_departure",
        "scheduled_arrival",
        "arrival_delay_minutes",
    )
    is_cancelled = holds(col("flight_state") == CANCELLED)
    return (
        newest_messages(flight_status, *timetable_cols, "flight_state")
        .select("flight_id", *timetable_cols, is_cancelled)
        .toDF("id", "src", "dst", "leaves", "arrives", "delay", "is_cancelled")
        .where("src != dst AND src != '' AND dst != '' AND arrives > leaves")
    )


def earliest_arrivals(
    flight_status: DataFrame,
    home: DataFrame,
    start: datetime,
    min_connection: timedelta = MIN_CONNECTION,
) -> DataFrame:
    """Find the earliest arrival at each airport, leaving `home` at or after `start`. Break ties by fewest legs."""
    flights = _build_timetable(flight_status).where(~col("is_cancelled"))
    return graph.find_earliest_arrivals(
        flights, home, timestamp(start), lit(min_connection)
    ).select(
        col("node").alias("airport"),
        col("time").alias("earliest_arrival"),
        size("path").alias("n_legs"),
        array_join(col("path").cast("array<string>"), ">").alias("flight_ids"),
    )


def _build_flight_events(flights: DataFrame) -> DataFrame:
    """Unpivot each flight into an arrival event and a departure event, each with its scheduled `time`.

    Early arrivals make the same connections as on-time ones, so their `delay` is clamped to 0. Departures also get 0.
    """
    delay = when(col("delay") < 0, 0).otherwise(col("delay"))
    arrival_cols = "dst", "src", lit(True), delay, "arrives"
    departure_cols = (
        "src",
        "dst",
        lit(False),
        lit(0).cast(flights.schema["delay"].dataType),
        "leaves",
    )
    stacked_events = stack(lit(2), *arrival_cols, *departure_cols).alias(
        "via_airport", "other", "is_arrival", "delay", "time"
    )
    return flights.select("is_cancelled", stacked_events)


def _choose_bucket_duration(events: DataFrame, num_partitions: int) -> timedelta:
    """Size time buckets to fill only a fraction of a partition, even at the busiest airport's peak daily rate."""
    daily_counts = events.groupBy("via_airport", col("time").cast("date")).count()
    stats = compute_aggregates(
        daily_counts, total=zeroifnull(F.sum("count")), busiest=F.max("count")
    )
    target_rows = max(
        stats["total"] / (num_partitions * _TIME_BUCKETS_PER_TASK), _MIN_STRETCH_ROWS
    )
    return timedelta(days=target_rows / (stats["busiest"] or 1))


def _build_timelines(
    events: DataFrame,
    shortest: timedelta,
    longest: timedelta,
    length: timedelta | None = None,
) -> DataFrame:
    """Expand events into (`mark`, `moment`) markers by airport and time bucket. Only late arrivals emit `_READY`.

    An arrival is shuffled once to each bucket containing one of its markers, and expanded only after the shuffle.
    Shuffled rows store just the bucket offset from the event's own bucket (`ahead`), which is usually 0.
    """
    num_partitions = get_shuffle_partitions(events.sparkSession)
    length = length or _choose_bucket_duration(events, num_partitions)
    arrives_at = when(col("is_arrival"), col("time"))
    departs_at = when(~col("is_arrival"), col("time"))
    opens_at = arrives_at + lit(shortest)
    closes_at = arrives_at + lit(longest + _TICK)
    ready_at = when(
        col("delay") > 0, least(opens_at + make_dt_interval(mins="delay"), closes_at)
    )
    marker_times = [opens_at, ready_at, closes_at, departs_at]
    event_bucket = epoch_periods(col("time"), length)
    bucket_offsets = array_distinct(
        array(
            *[
                epoch_periods(marker_time, length) - event_bucket
                for marker_time in marker_times
            ]
        )
    )
    target_bucket = event_bucket + col("ahead")
    return (
        events.select(explode(bucket_offsets).alias("ahead"), "*")
        .where(all_not_null("ahead"))
        .repartition(num_partitions, "via_airport", target_bucket)
        .withColumn("stretch", target_bucket)
        .select("*", posexplode(array(*marker_times)).alias("mark", "moment"))
        .where(epoch_periods(col("moment"), length) == col("stretch"))
    )


def _count_within_buckets(timelines: DataFrame) -> DataFrame:
    """Compute departure and partial connection counts per time bucket and `other` airport, ignoring earlier buckets.

    Each count's `_weight` column is the multiplier for departures to a third airport in earlier buckets.
    `last_opens` is the latest time in the bucket at which an arrival's connection window opens.
    """
    marker = col("mark")
    is_flown = ~col("is_cancelled")
    departure_filters = {
        "scheduled": marker == _LEAVES,
        "flown": (marker == _LEAVES) & is_flown,
    }

    def running_count(condition: Column, *keys: str) -> Column:
        window = Window.partitionBy(*_TIME_BUCKET_KEYS, *keys).orderBy("moment", "mark")
        return count_if(condition).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def interval_weight(
        start_marker: int, end_marker: int, arrival_filter: Column
    ) -> Column:
        return (
            when(arrival_filter & (marker == end_marker), 1)
            .when(arrival_filter & (marker == start_marker), -1)
            .otherwise(0)
        )

    missed_weight = interval_weight(_OPENS, _READY, is_flown & (col("delay") > 0))
    weights = {
        "n_connections": interval_weight(_OPENS, _CLOSES, lit(True)),
        "n_unknown": interval_weight(_OPENS, _CLOSES, is_flown & isnull("delay")),
        "n_missed": missed_weight,
        "n_made": interval_weight(_OPENS, _CLOSES, is_flown & all_not_null("delay"))
        - missed_weight,
    }
    onward_counts = {
        f"n_{kind}": running_count(condition) - running_count(condition, "other")
        for kind, condition in departure_filters.items()
    }
    return (
        timelines.withColumns(onward_counts)
        .groupBy(*_TIME_BUCKET_KEYS, "other")
        .agg(
            *[
                count_if(condition).alias(kind)
                for kind, condition in departure_filters.items()
            ],
            *[
                F.sum(weights[name] * col(f"n_{kind}")).alias(name)
                for name, kind in _COUNTS.items()
            ],
            *[F.sum(weights[name]).alias(f"{name}_weight") for name in _COUNTS],
            F.max(when(marker == _OPENS, col("moment"))).alias("last_opens"),
        )
    )


def _count_across_buckets(
    bucket_counts: DataFrame, length: timedelta, window_duration: timedelta
) -> DataFrame:
    """Compute the adjustments to `_count_within_buckets` for departures in earlier time buckets.

    Each airport's departures are pre-aggregated per bucket. Return flights to an origin cancel out unless an arrival
    from there has an open connection window at the bucket's end. That can only be ruled out locally if buckets are
    at least as long as the connection window.
    """
    weight_cols = [f"{name}_weight" for name in _COUNTS]
    has_weight = greatest(*map(F.abs, weight_cols)) > 0
    is_open_at_bucket_end = epoch_periods(
        col("last_opens") + lit(window_duration), length
    ) > col("stretch")
    needs_return_adjustment = (col("scheduled") > 0) & (
        is_open_at_bucket_end | lit(length < window_duration)
    )
    destination_key = explode(
        when(has_weight, array(lit(""), "other")).otherwise(array("other"))
    )
    is_route = col("only_to") != ""
    departure_kinds = ("scheduled", "flown")
    route_counts = (
        bucket_counts.where(has_weight | needs_return_adjustment)
        .select(
            *_TIME_BUCKET_KEYS,
            "other",
            *weight_cols,
            *departure_kinds,
            destination_key.alias("only_to"),
        )
        .withColumns(
            {kind: when(is_route, col(kind)).otherwise(0) for kind in departure_kinds}
        )
    )
    airport_counts = (
        bucket_counts.where(col("scheduled") > 0)
        .groupBy(*_TIME_BUCKET_KEYS)
        .agg(*[F.sum(kind).alias(kind) for kind in departure_kinds])
        .withColumn("only_to", lit(""))
    )
    prefix_sums = totals_before(
        route_counts.unionByName(airport_counts, allowMissingColumns=True),
        ["via_airport", "only_to"],
        ["stretch", "scheduled"],
        {"n_scheduled": col("scheduled"), "n_flown": col("flown")},
    )
    sign = when(is_route, -1).otherwise(1)
    adjustments = [
        (sign * col(f"{name}_weight") * col(f"n_{kind}")).alias(name)
        for name, kind in _COUNTS.items()
    ]
    return prefix_sums.where(has_weight).select("other", "via_airport", *adjustments)


def count_connection_outcomes(
    flight_status: DataFrame,
    shortest: timedelta = MIN_CONNECTION,
    longest: timedelta = MAX_CONNECTION,
) -> DataFrame:
    """Count scheduled connections to a third airport per inbound route, as cancelled, unknown, missed or made.

    Uses a sweep line to avoid a self-join of flights. Each arrival adds markers to its airport's departure timeline
    for when its connection window opens, its passengers are ready and the window closes. Counts are derived from
    the number of departures before each marker, excluding return flights. To mitigate skew at hubs, timelines are
    split into time buckets that are counted independently, and only their per-route sums feed the running totals.
    """
    events = _build_flight_events(
        materialize(_build_timetable(flight_status).drop("id"))
    )
    bucket_duration = _choose_bucket_duration(
        events, get_shuffle_partitions(events.sparkSession)
    )
    bucket_counts = materialize(
        _count_within_buckets(
            _build_timelines(events, shortest, longest, bucket_duration)
        )
    )
    adjustments = _count_across_buckets(
        bucket_counts, bucket_duration, longest + _TICK - shortest
    )
    counts = (
        adjustments.union(bucket_counts.select(*adjustments.columns))
        .groupBy(col("other").alias("departure_airport"), "via_airport")
        .agg(*[F.sum(name).alias(name) for name in _COUNTS])
    )
    return counts.where(col("n_connections") > 0).select(
        "departure_airport",
        "via_airport",
        "n_connections",
        expr("n_connections - n_unknown - n_missed - n_made").alias("n_cancelled"),
        "n_unknown",
        "n_missed",
        "n_made",
        percent(col("n_made"), col("n_connections") - col("n_unknown")).alias(
            "made_pct"
        ),
    )
