"""Filter and rank destinations, and report why routes are excluded from the shortlist."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit, upper, when

from sunward.functions.logic import all_not_null, holds
from sunward.functions.measures import round_for_comparison
from sunward.operators.ranking import pareto_front, top_per_group
from sunward.vocabulary import CO2_COLUMN, ROUTE_KEYS

SUMMARY_COLUMNS = (
    "airport",
    "city",
    CO2_COLUMN,
    "punctual_pct",
    "avg_temperature_air_f",
)


@dataclass(frozen=True)
class Criteria:
    """Destination filter criteria. Thresholds are inclusive, and comparisons on null values evaluate to null."""

    min_punctual_pct: float = 50
    min_temperature_f: float = 70
    needs_attractions: bool = True

    def is_punctual(self) -> Column:
        return col("punctual_pct") >= self.min_punctual_pct

    def is_warm(self) -> Column:
        return col("avg_temperature_air_f") >= self.min_temperature_f

    def is_attractive(self) -> Column:
        """Check for a Korean restaurant plus a zoo or aquarium. Always true if attractions are not required."""
        if not self.needs_attractions:
            return lit(True)
        return (col("korean_restaurant_cnt") > 0) & (
            (col("zoo_cnt") > 0) | (col("aquarium_cnt") > 0)
        )

    def are_met(self) -> Column:
        return self.is_punctual() & self.is_warm() & self.is_attractive()


WITH_ATTRACTIONS = Criteria()
WITHOUT_ATTRACTIONS = Criteria(needs_attractions=False)


def shortlist(destinations: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the destinations that meet the criteria."""
    return destinations.where(criteria.are_met())


def lowest_co2_first() -> list[Column]:
    """Return sort keys that order destinations by ascending CO2, with the airport code as a tiebreaker."""
    return [round_for_comparison(CO2_COLUMN), col("airport")]


def get_top_destinations(
    origin_destinations: DataFrame, criteria: Criteria = WITH_ATTRACTIONS, k: int = 10
) -> DataFrame:
    """Return the `k` shortlisted destinations with the lowest CO2 per seat for each origin."""
    top_destinations = top_per_group(
        shortlist(origin_destinations, criteria),
        ["departure_airport"],
        lowest_co2_first(),
        k,
    )
    return top_destinations.select("departure_airport", "position", *SUMMARY_COLUMNS)


def find_pareto_destinations(origin_destinations: DataFrame) -> DataFrame:
    """Find each origin's Pareto-optimal destinations, minimizing CO2 and maximizing punctuality and temperature."""
    candidates = origin_destinations.select(
        "departure_airport", *SUMMARY_COLUMNS
    ).where(all_not_null("avg_temperature_air_f"))
    costs = [
        round_for_comparison(CO2_COLUMN),
        -round_for_comparison("punctual_pct"),
        -round_for_comparison("avg_temperature_air_f"),
    ]
    return pareto_front(candidates, ["departure_airport"], costs, spread_by="airport")


def sweep_thresholds(
    origin_destinations: DataFrame,
    punctuality_thresholds: Sequence[int] = (40, 50, 60, 70, 80),
    temperature_thresholds: Sequence[int] = (60, 65, 70, 75, 80),
) -> DataFrame:
    """Return the number of qualifying destinations and their lowest CO2 for each origin and threshold pair."""
    meets_thresholds = (col("punctual_pct") >= col("min_punctual_pct")) & (
        col("avg_temperature_air_f") >= col("min_temperature_f")
    )
    return (
        origin_destinations.withColumns(
            {
                name: round_for_comparison(name)
                for name in ("punctual_pct", "avg_temperature_air_f")
            }
        )
        .withColumn("min_punctual_pct", explode(lit(list(punctuality_thresholds))))
        .withColumn("min_temperature_f", explode(lit(list(temperature_thresholds))))
        .groupBy("departure_airport", "min_punctual_pct", "min_temperature_f")
        .agg(
            count_if(meets_thresholds).alias("n_spots"),
            F.min(when(meets_thresholds, col(CO2_COLUMN))).alias("lowest_co2_kg"),
        )
    )


def compute_drop_reasons(
    route_metrics: DataFrame,
    airport_lookup: DataFrame,
    major_cities: DataFrame,
    city_weather: DataFrame,
    destination_cities: DataFrame,
    criteria: Criteria = WITH_ATTRACTIONS,
) -> DataFrame:
    """Label each route with the first check that excludes it from its origin's shortlist, or `shortlisted`."""

    def flag_city_names(cities: DataFrame, flag_column: str) -> DataFrame:
        return (
            cities.select(col("geo_name").alias("city"))
            .distinct()
            .withColumn(flag_column, lit(True))
        )

    airports = (
        airport_lookup.join(flag_city_names(major_cities, "is_major"), "city", "left")
        .join(flag_city_names(city_weather, "has_weather"), "city", "left")
        .join(destination_cities, "city", "left")
    )
    reason = (
        when(isnull(CO2_COLUMN), "no_emissions")
        .when(isnull("punctual_pct"), "no_punctuality")
        .when(isnull("city"), "unknown_airport")
        .when(isnull("is_major"), "not_major_city")
        .when(isnull("has_weather"), "no_weather")
        .when(isnull("geo_id"), "no_attractions")
        .when(~holds(criteria.is_punctual()), "unpunctual")
        .when(~holds(criteria.is_warm()), "too_cold")
        .when(~holds(criteria.is_attractive()), "wrong_attractions")
        .otherwise("shortlisted")
    )
    join_condition = upper("arrival_airport") == col("iata")
    return route_metrics.join(airports, join_condition, "left").select(
        *ROUTE_KEYS, reason.alias("reason")
    )
