"""Streaming jobs over the flight status and emissions feeds."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
    window,
)

from sunward.functions.logic import all_not_null
from sunward.functions.measures import (
    co2_kg_per_seat,
    is_punctual,
    percent,
    percent_true,
)
from sunward.functions.parts import IDS_PER_PARTITION, day_partition, id_partition
from sunward.functions.time import from_utc_ntz, to_utc_ntz
from sunward.operators.intervals import lookback_join
from sunward.operators.joins import join_null_safe, skew_join
from sunward.operators.merge import replace_rows_by_key
from sunward.operators.ranking import last_per_key
from sunward.plans.flights import MESSAGE_ORDER, normalize_status_columns
from sunward.session import default_settings
from sunward.sources.scratch import ScratchDirectory
from sunward.sources.tables import AppendTable, PartitionedTable, VersionedTable
from sunward.streaming.job import StreamJob, add_to_totals, create_foreach_batch_job
from sunward.vocabulary import ARRIVED, CO2_COLUMN, ROUTE_KEYS

_ROUTE_TOTALS_SCHEMA = "departure_airport string, arrival_airport string, n_flights bigint, n_punctual bigint"
_DAY_TOTALS_SCHEMA = (
    "departure_airport string, flight_date date, n_estimates bigint, co2_kg double"
)
_PAIRS_SCHEMA = "status_id bigint, estimate_id bigint, flight_id bigint, timeliness string, co2_kg_per_seat double"
# Two boolean flags give four output partitions. Allowing more writers than that avoids a per-task sort by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


def corrected_punctuality(
    flight_status: DataFrame, folder: str, ids_per_part: int = IDS_PER_PARTITION
) -> StreamJob:
    """Maintain punctuality per route, counting only the latest status message for each flight.

    A state table stores the latest messages, and each batch reads and rewrites only the partitions containing its
    flights. Route totals are updated by adding those partitions' new counts and subtracting their previous counts.
    """
    spark = flight_status.sparkSession
    message = struct(*MESSAGE_ORDER, *ROUTE_KEYS, is_punctual().alias("punctual"))
    messages = (
        normalize_status_columns(flight_status)
        .where(all_not_null("flight_id"))
        .select("flight_id", message.alias("message"))
    )
    latest = PartitionedTable(
        spark,
        f"{folder}/flights",
        messages.schema,
        id_partition("flight_id", ids_per_part),
    )
    totals = VersionedTable(spark, f"{folder}/routes", _ROUTE_TOTALS_SCHEMA)

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        valid_df = df.select("message.*").where(all_not_null(*ROUTE_KEYS, "punctual"))
        punctual_delta = sign * col("punctual").cast("int")
        return valid_df.select(
            *ROUTE_KEYS,
            lit(sign).alias("n_flights"),
            punctual_delta.alias("n_punctual"),
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        partitions = latest.parts_of(batch_df) if latest.filled_parts() else None
        # Read the pre-batch state so that a retry after a partial failure still sees the messages it overwrote.
        previous_df = latest.read_before(batch_label, partitions)
        latest.replace(
            last_per_key(previous_df.union(batch_df), ["flight_id"], ["message"]),
            batch_label,
            partitions,
        )
        add_to_totals(
            totals,
            compute_deltas(latest.read(partitions), 1).union(
                compute_deltas(previous_df, -1)
            ),
            ROUTE_KEYS,
            batch_label,
        )

    def read_result() -> DataFrame:
        punctual_pct = percent(col("n_punctual"), col("n_flights"))
        return (
            totals.read()
            .where(col("n_flights") > 0)
            .select(*ROUTE_KEYS, "n_flights", punctual_pct.alias("punctual_pct"))
        )

    return create_foreach_batch_job(
        messages, folder, process_batch, read_result, store_batch=False
    )


def daily_emissions(
    emissions: DataFrame, folder: str, ids_per_part: int = IDS_PER_PARTITION
) -> StreamJob:
    """Maintain the mean CO2 per seat by departure airport and day, deduplicating estimates.

    Duplicates are detected no matter how late they arrive. The deduplication table stores only estimate IDs,
    and each batch reads and rewrites only the partitions containing its IDs.
    """
    spark = emissions.sparkSession
    group_keys = ["departure_airport", "flight_date"]
    totals = VersionedTable(spark, f"{folder}/days", _DAY_TOTALS_SCHEMA)
    seen_table = PartitionedTable(
        spark,
        f"{folder}/seen",
        "estimate_id bigint",
        id_partition("estimate_id", ids_per_part),
    )
    estimates = emissions.select(
        "estimate_id",
        "departure_airport",
        col("scheduled_departure").cast("date").alias("flight_date"),
        co2_kg_per_seat().alias("co2_kg"),
    ).where(all_not_null(*group_keys, "co2_kg"))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        partitions = seen_table.parts_of(batch_df)
        seen_ids = seen_table.read(partitions)
        new_df = batch_df.distinct().join(seen_ids, "estimate_id", "left_anti")
        # Write the totals first so that a retry after a partial failure still treats these estimates as new.
        add_to_totals(
            totals,
            new_df.select(*group_keys, "co2_kg", lit(1).alias("n_estimates")),
            group_keys,
            batch_label,
        )
        seen_table.replace(
            seen_ids.union(new_df.select("estimate_id")), batch_label, partitions
        )

    def read_result() -> DataFrame:
        return totals.read().select(
            *group_keys,
            "n_estimates",
            (col("co2_kg") / col("n_estimates")).alias(CO2_COLUMN),
        )

    return create_foreach_batch_job(estimates, folder, process_batch, read_result)


def delay_alerts(
    flight_status: DataFrame, folder: str, below_pct: float = 50, min_arrivals: int = 5
) -> StreamJob:
    """Maintain low-punctuality alerts per airport over 24-hour windows that slide every six hours.

    A message can raise or clear an alert no matter how late it arrives. State size grows with the number
    of airports and days, not the number of messages.
    """
    arrivals = (
        normalize_status_columns(flight_status)
        .where(all_not_null("arrival_airport", "arrival_actual_ingate_timeliness"))
        .select(
            "arrival_airport",
            is_punctual().alias("punctual"),
            from_utc_ntz(col("updated_at")).alias("time"),
        )
    )
    window_stats = (
        arrivals.groupBy("arrival_airport", window("time", "24 hours", "6 hours"))
        .agg(
            count("*").alias("n_arrivals"),
            percent_true(col("punctual")).alias("punctual_pct"),
        )
        .select(
            "arrival_airport",
            to_utc_ntz(col("window.start")).alias("window_start"),
            "n_arrivals",
            "punctual_pct",
        )
    )
    alerts = VersionedTable(
        flight_status.sparkSession, f"{folder}/alerts", window_stats.schema
    )

    def process_batch(updated_windows: DataFrame, batch_label: str) -> None:
        active_alerts = updated_windows.where(
            (col("n_arrivals") >= min_arrivals) & (col("punctual_pct") < below_pct)
        )
        alerts.replace(
            replace_rows_by_key(
                alerts.read(),
                updated_windows.select("arrival_airport", "window_start"),
                active_alerts,
            ),
            batch_label,
        )

    return create_foreach_batch_job(window_stats, folder, process_batch, alerts.read)


def route_late_messages(
    flight_status: DataFrame, folder: str, allowance: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Write messages to the `main` table, or to `late` if delayed beyond `allowance`, partitioned by `event_date`.

    Lateness is computed per row rather than from a watermark, so it does not depend on batch boundaries.
    The job's result is the union of both tables, with each row's table name in the `destination` column.
    """
    spark = flight_status.sparkSession
    messages = flight_status.withColumn("event_date", col("updated_at").cast("date"))
    is_late = col("received_at") > col("updated_at") + lit(allowance)
    table_filters = {"main": ~is_late, "late": is_late}
    writers = [
        messages.where(condition)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .options(
            path=f"{folder}/{name}", checkpointLocation=f"{folder}/checkpoint/{name}"
        )
        for name, condition in table_filters.items()
    ]

    def read_result() -> DataFrame:
        reader = spark.read.schema(messages.schema)
        table_dfs = [
            reader.parquet(f"{folder}/{name}").withColumn("destination", lit(name))
            for name in table_filters
        ]
        return reduce(DataFrame.unionByName, table_dfs)

    return StreamJob(spark, writers, read_result)


def count_daily_arrivals(routed_messages: DataFrame) -> DataFrame:
    """Count rows and distinct messages per destination and date in the output of `route_late_messages`."""
    return routed_messages.groupBy("destination", "event_date").agg(
        count("*").alias("n_rows"), count_distinct("status_id").alias("n_messages")
    )


def match_arrivals(
    flight_status: DataFrame,
    emissions: DataFrame,
    folder: str,
    lookback: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Join each arrival message to its flight's estimates from the preceding `lookback` and append the pairs.

    Events are partitioned by date received, and each batch reads only the days within its join range. New arrivals
    join to all estimates and old arrivals only to new ones, so no pair is emitted twice. Unlike a stream-stream join,
    which keeps a flight's state in one task, this spreads hot keys across tasks and never drops late rows.

    A batch's new rows are staged in partitions by feed, so each side of the join scans only its own rows, and by
    whether a stored day is in range, so the lookup of old rows scans only the new rows that could match one.
    """
    spark = flight_status.sparkSession
    arrivals = flight_status.where(col("flight_state") == ARRIVED).select(
        "flight_id",
        "received_at",
        "status_id",
        col("arrival_actual_ingate_timeliness").alias("timeliness"),
    )
    estimates = emissions.select(
        "flight_id",
        "received_at",
        "estimate_id",
        co2_kg_per_seat().alias("co2_kg_per_seat"),
    )
    events = arrivals.unionByName(estimates, allowMissingColumns=True).where(
        all_not_null("flight_id")
    )
    event_log = PartitionedTable(
        spark, f"{folder}/events", events.schema, day_partition("received_at")
    )
    pairs = AppendTable(spark, f"{folder}/pairs", _PAIRS_SCHEMA)

    def build_pairs(df: DataFrame, last_stored_day: int | None) -> DataFrame:
        is_new = col("is_new")
        arrival_events = df.where(all_not_null("status_id")).select(
            *arrivals.columns, is_new.alias("arrival_is_new")
        )
        can_match_old = is_new & (day_partition("received_at") <= lit(last_stored_day))
        join_flag = explode(
            when(can_match_old, lit([True, False])).otherwise(lit([True]))
        )
        estimate_events = df.where(all_not_null("estimate_id")).select(
            *estimates.columns, join_flag.alias("arrival_is_new")
        )
        return lookback_join(
            arrival_events,
            estimate_events,
            ["flight_id", "arrival_is_new"],
            "received_at",
            lookback,
        )

    def expand_by_lookback(days: set[int]) -> set[int]:
        lookback_days = -(-lookback // timedelta(days=1))
        return {
            day + offset
            for day in days
            for offset in range(-lookback_days, lookback_days + 1)
        }

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_days = event_log.parts_of(batch_df)
        stored_days = event_log.filled_parts() & expand_by_lookback(batch_days)
        same_day_events = event_log.read(batch_days)
        in_range_events = event_log.read(stored_days)
        flags = {
            "is_arrival": all_not_null("status_id"),
            "is_near": day_partition("received_at").isin(
                expand_by_lookback(stored_days)
            ),
        }
        with ScratchDirectory(spark, "arrivals") as scratch:
            deduped_df = join_null_safe(
                batch_df.distinct(),
                same_day_events,
                ["status_id", "estimate_id"],
                "left_anti",
            )
            with default_settings(deduped_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                new_df = scratch.store_apart(
                    deduped_df.withColumns({"is_new": lit(True), **flags}), *flags
                )
            old_df = skew_join(
                in_range_events,
                new_df.where("is_near").select("flight_id").distinct(),
                "flight_id",
                "left_semi",
            )
            scratch.store(old_df.withColumn("is_new", lit(False)))
            # Write the pairs first so that a retry after a partial failure still treats these rows as new.
            pairs.append(
                build_pairs(
                    scratch.read_all(new_df.drop(*flags).schema),
                    max(stored_days, default=None),
                ),
                batch_label,
            )
            event_log.replace(
                same_day_events.union(new_df.select(*events.columns)),
                batch_label,
                batch_days,
            )

    return create_foreach_batch_job(
        events, folder, process_batch, pairs.read, store_batch=False
    )
