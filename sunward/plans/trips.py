"""Trip booking reports: return flights, carrier emissions and route punctuality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, struct, when

from sunward.functions.logic import all_not_null
from sunward.functions.measures import (
    co2_kg_per_seat,
    round_for_comparison,
    is_punctual,
    weighted_mean,
)
from sunward.functions.time import seconds_between
from sunward.operators.ranking import last_per_key
from sunward.operators.sequences import as_of_join
from sunward.plans.flights import get_latest_estimates, newest_messages
from sunward.plans.shortlist import Criteria
from sunward.sources.scratch import materialize
from sunward.vocabulary import CANCELLED, CO2_COLUMN, ROUTE_KEYS

# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def find_return_flights(
    flight_status: DataFrame,
    min_stay: timedelta = timedelta(days=5),
    max_stay: timedelta = timedelta(days=7),
) -> DataFrame:
    """Match each flight to the latest return flight that gives a stay between `min_stay` and `max_stay`.

    The return flight columns are null if there is no match. Each flight uses its latest status message
    and is excluded if that is a cancellation. Ties on return departure time go to the highest flight ID.
    """
    schedule_columns = (*ROUTE_KEYS, "scheduled_departure", "scheduled_arrival")
    flights = materialize(
        newest_messages(flight_status, *schedule_columns, "flight_state")
        .where(
            all_not_null(*schedule_columns) & ~col("flight_state").eqNullSafe(CANCELLED)
        )
        .select("flight_id", *schedule_columns)
    )
    return_flights = flights.select(
        col("arrival_airport").alias("departure_airport"),
        col("departure_airport").alias("arrival_airport"),
        col("scheduled_departure").alias("leave_by"),
        col("flight_id").alias("return_flight_id"),
        col("scheduled_departure").alias("return_departure"),
    )
    round_trips = as_of_join(
        flights.withColumn("leave_by", col("scheduled_arrival") + lit(max_stay)),
        last_per_key(return_flights, [*ROUTE_KEYS, "leave_by"], ["return_flight_id"]),
        ROUTE_KEYS,
        "leave_by",
    )
    stay_seconds = seconds_between(col("scheduled_arrival"), col("return_departure"))
    return_details = struct(
        "return_flight_id",
        "return_departure",
        (stay_seconds / 3600).alias("stay_hours"),
    )
    return round_trips.withColumn(
        "back", when(stay_seconds >= min_stay.total_seconds(), return_details)
    ).select("flight_id", *ROUTE_KEYS, "scheduled_arrival", "back.*")


def find_lowest_co2_carriers(emissions: DataFrame) -> DataFrame:
    """Find the carrier with the lowest CO2 per seat on each route, and its saving relative to the route mean.

    Flights are deduplicated to their latest estimate and included only if that estimate is positive.
    """
    flights = get_latest_estimates(
        emissions.withColumn(CO2_COLUMN, co2_kg_per_seat()),
        *ROUTE_KEYS,
        "carrier_code",
        CO2_COLUMN,
    )
    carrier_emissions = (
        flights.where(all_not_null(*ROUTE_KEYS, "carrier_code") & (col(CO2_COLUMN) > 0))
        .groupBy(*ROUTE_KEYS, "carrier_code")
        .agg(avg(CO2_COLUMN).alias(CO2_COLUMN), count("*").alias("n_flights"))
    )
    best_carrier = F.min(
        struct(round_for_comparison(CO2_COLUMN), "carrier_code", CO2_COLUMN)
    )
    saving_kg = (
        weighted_mean(col(CO2_COLUMN), col("n_flights")) - best_carrier[CO2_COLUMN]
    )
    return carrier_emissions.groupBy(*ROUTE_KEYS).agg(
        count("*").alias("n_carriers"),
        best_carrier["carrier_code"].alias("carrier_code"),
        best_carrier[CO2_COLUMN].alias(CO2_COLUMN),
        when(round_for_comparison(saving_kg) > 0, saving_kg)
        .otherwise(0.0)
        .alias("saving_kg"),
    )


def compute_punctuality_intervals(
    flight_status: DataFrame, threshold_pct: float = Criteria.min_punctual_pct
) -> DataFrame:
    """Compute each route's punctuality and 95% Wilson score interval, and compare the interval to the threshold.

    A route with only two flights can make the shortlist by chance; its `verdict` here is `undecided`.
    Flights are deduplicated to their latest status message, since duplicates would overstate confidence.
    """
    flights = newest_messages(
        flight_status.withColumn("punctual", is_punctual()), *ROUTE_KEYS, "punctual"
    )
    route_counts = (
        flights.where(all_not_null(*ROUTE_KEYS, "punctual"))
        .groupBy(*ROUTE_KEYS)
        .agg(count("*").alias("n_flights"), count_if("punctual").alias("n_punctual"))
    )
    n = col("n_flights")
    n_punctual = col("n_punctual")
    margin = _Z_SCORE_95 * sqrt(n_punctual / n * (n - n_punctual) + _Z_SCORE_95**2 / 4)
    upper_bound = (
        (n_punctual + _Z_SCORE_95**2 / 2 + margin) / (n + _Z_SCORE_95**2) * 100
    )
    # Equivalent to subtracting the margin, but gives exactly 0 for a route with no punctual flights.
    lower_bound = (
        n_punctual / n * n_punctual / (n_punctual + _Z_SCORE_95**2 / 2 + margin) * 100
    )
    verdict = (
        when(lower_bound >= threshold_pct, "punctual")
        .when(upper_bound < threshold_pct, "unpunctual")
        .otherwise("undecided")
    )
    metrics = {
        "punctual_pct": n_punctual / n * 100,
        "low_pct": lower_bound,
        "high_pct": upper_bound,
        "verdict": verdict,
    }
    return route_counts.withColumns(metrics).drop("n_punctual")
