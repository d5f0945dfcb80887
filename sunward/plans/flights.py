"""Reports on the flight status and emissions feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    upper,
    weekday,
    when,
)

from sunward.functions.logic import all_not_null, holds
from sunward.functions.measures import co2_kg_per_seat, is_punctual, percent
from sunward.operators.joins import broadcast_if_small, look_up
from sunward.operators.ranking import last_per_key
from sunward.vocabulary import CANCELLED, ROUTE_KEYS, STATUS_ROUTE_RENAMES

MESSAGE_ORDER = ("updated_at", "status_id")
ESTIMATE_ORDER = ("received_at", "estimate_id")

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def _get_latest_per_flight(
    feed: DataFrame, order_cols: tuple[str, ...], columns: tuple[str, ...]
) -> DataFrame:
    valid_records = feed.where(all_not_null("flight_id")).select(
        "flight_id", *order_cols, *columns
    )
    return last_per_key(valid_records, ["flight_id"], order_cols)


def normalize_status_columns(flight_status: DataFrame) -> DataFrame:
    """Rename the status feed's airport columns to the standard route key names."""
    return flight_status.withColumnsRenamed(STATUS_ROUTE_RENAMES)


def newest_messages(flight_status: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from each flight's latest status message, using the names from `normalize_status_columns`."""
    return _get_latest_per_flight(
        normalize_status_columns(flight_status), MESSAGE_ORDER, columns
    )


def get_latest_estimates(emissions: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from each flight's latest emissions estimate."""
    return _get_latest_per_flight(emissions, ESTIMATE_ORDER, columns)


def with_cities(flight_status: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Add `departure_city` and `arrival_city` to each status message, null for unknown airport codes."""
    lookup = broadcast_if_small(airport_lookup)
    with_departure_city = look_up(
        flight_status, upper("departure_iata_airport_code"), lookup, "departure_city"
    )
    return look_up(
        with_departure_city, upper("arrival_iata_airport_code"), lookup, "arrival_city"
    )


def reconcile_feeds(flight_status: DataFrame, emissions: DataFrame) -> DataFrame:
    """Full outer join each flight's latest status and latest estimate to report missing records and mismatches."""
    latest_statuses = newest_messages(
        flight_status, *ROUTE_KEYS, "arrival_actual_ingate_timeliness"
    ).withColumnsRenamed({name: f"reported_{name}" for name in ROUTE_KEYS})
    latest_estimates = get_latest_estimates(
        emissions.withColumn("co2_kg_per_seat", co2_kg_per_seat()),
        *ROUTE_KEYS,
        "co2_kg_per_seat",
    )
    coverage = (
        when(isnull("estimate_id"), "status_only")
        .when(isnull("status_id"), "estimate_only")
        .otherwise("both")
    )
    same_departure, same_arrival = (
        col(name) == col(f"reported_{name}") for name in ROUTE_KEYS
    )
    return latest_statuses.join(latest_estimates, "flight_id", "full").select(
        "flight_id",
        coverage.alias("coverage"),
        "status_id",
        "estimate_id",
        when(coverage == "both", holds(same_departure & same_arrival)).alias(
            "same_route"
        ),
        col("arrival_actual_ingate_timeliness").alias("timeliness"),
        "co2_kg_per_seat",
    )


def build_carrier_scorecard(flight_status: DataFrame) -> DataFrame:
    """Roll up cancellations, punctuality and delay by carrier and departure airport, by carrier, and overall."""
    group_cols = ("carrier_code", "departure_airport")
    flights = newest_messages(
        flight_status,
        *group_cols,
        "flight_state",
        "arrival_delay_minutes",
        "arrival_actual_ingate_timeliness",
    )
    # Sums and counts roll up exactly, so the flights are aggregated once rather than once per level.
    base_totals = flights.groupBy(*group_cols).agg(
        count("*").alias("flights"),
        count_if(col("flight_state") == CANCELLED).alias("cancelled"),
        count(is_punctual()).alias("labelled"),
        count_if(is_punctual()).alias("punctual"),
        count("arrival_delay_minutes").alias("timed"),
        F.sum("arrival_delay_minutes").alias("delay"),
    )
    rollup_levels = [
        struct(
            lit(level).alias("level"),
            *[
                when(lit(name in level_cols), col(name)).alias(name)
                for name in group_cols
            ],
        )
        for level, level_cols in {
            "carrier_airport": group_cols,
            "carrier": group_cols[:1],
            "total": (),
        }.items()
    ]
    zero_total_row = base_totals.sparkSession.sql(
        "SELECT 'total' AS level, 0L AS flights, 0L AS cancelled"
    )
    return (
        base_totals.select(
            inline(array(*rollup_levels)), *base_totals.drop(*group_cols).columns
        )
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            F.sum("flights").alias("n_flights"),
            F.sum("cancelled").alias("n_cancelled"),
            percent(F.sum("punctual"), F.sum("labelled")).alias("punctual_pct"),
            try_divide(F.sum("delay"), F.sum("timed")).alias("mean_delay_minutes"),
        )
    )


def compute_rolling_punctuality(flight_status: DataFrame) -> DataFrame:
    """Compute each route's punctuality per departure date and over a 7-day rolling window ending on that date."""
    daily_counts = (
        normalize_status_columns(flight_status)
        .where(
            all_not_null(
                *ROUTE_KEYS, "scheduled_departure", "arrival_actual_ingate_timeliness"
            )
        )
        .groupBy(
            *ROUTE_KEYS, col("scheduled_departure").cast("date").alias("flight_date")
        )
        .agg(
            count("*").alias("n_arrivals"), count_if(is_punctual()).alias("n_punctual")
        )
    )
    window_7d = (
        Window.partitionBy(*ROUTE_KEYS)
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    arrivals_7d = F.sum("n_arrivals").over(window_7d)
    return daily_counts.select(
        *ROUTE_KEYS,
        "flight_date",
        "n_arrivals",
        percent(col("n_punctual"), col("n_arrivals")).alias("punctual_pct"),
        arrivals_7d.alias("n_arrivals_7d"),
        percent(F.sum("n_punctual").over(window_7d), arrivals_7d).alias(
            "punctual_pct_7d"
        ),
    )


def estimate_delay_quantiles(
    flight_status: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delays per airport, with a relative rank error of at most 1/`accuracy`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = percentile_approx(
        "arrival_delay_minutes", list(quantiles.values()), accuracy
    )
    return (
        normalize_status_columns(flight_status)
        .where(all_not_null("arrival_airport", "arrival_delay_minutes"))
        .groupBy("arrival_airport")
        .agg(
            count("*").alias("n_delays"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def find_busiest_routes(
    flight_status: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Return the routes that account for at least `min_share` of all messages with non-null route keys.

    Route cardinality is low regardless of message volume, so map-side aggregation shuffles no more
    data than frequent-item sketches would, and `approx_rows` is exact.
    """
    route_counts = (
        normalize_status_columns(flight_status)
        .where(all_not_null(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(count("*").alias("approx_rows"))
    )
    total_rows = route_counts.agg(F.sum("approx_rows")).scalar()
    return route_counts.withColumn("total_rows", total_rows).where(
        col("approx_rows") / col("total_rows") >= min_share
    )


def build_daily_flight_sketches(flight_status: DataFrame) -> DataFrame:
    """Compute the message count and a HyperLogLog sketch of flight IDs per departure airport and day."""
    return (
        normalize_status_columns(flight_status)
        .where(all_not_null("flight_id", "departure_airport"))
        .groupBy("departure_airport", col("updated_at").cast("date").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("flight_id", _SKETCH_BITS).alias("flights"),
        )
    )


def estimate_weekly_distinct_flights(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights per airport and week by merging the sketches from `build_daily_flight_sketches`."""
    week_start = date_sub("day", weekday("day"))
    return daily_sketches.groupBy(
        "departure_airport", week_start.alias("week_start")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("flights")).alias("approx_flights"),
    )
