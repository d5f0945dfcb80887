"""Join routes to their destination cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, avg, col, desc, upper

from sunward.functions.logic import all_not_null
from sunward.functions.measures import co2_kg_per_seat, is_punctual, percent_true
from sunward.operators.joins import look_up
from sunward.operators.ranking import first_per_key
from sunward.vocabulary import (
    ATTRACTION_CATEGORIES,
    CO2_COLUMN,
    ROUTE_KEYS,
    ROUTE_MEASURES,
    STATUS_ROUTE_RENAMES,
    WEATHER_MEASURES,
)


def largest_city_first() -> list[Column]:
    """Return the sort order for ranking cities with the same name: population descending, then `geo_id`."""
    return [desc("total_population"), asc("geo_id")]


def harmonized_spots(flights: DataFrame, city_weather: DataFrame) -> DataFrame:
    """Join flights to city weather on arrival city name. Cities that share a name each produce a row."""
    return flights.join(city_weather, col("arrival_city") == col("geo_name"))


def with_attractions(spots: DataFrame, attractions: DataFrame) -> DataFrame:
    """Add attraction counts, dropping spots whose city has none. The join key is `geo_id`, never the city name."""
    return spots.join(attractions.drop("geo_name"), "geo_id").select(
        *spots.columns, *ATTRACTION_CATEGORIES
    )


def route_figures(
    emissions: DataFrame, flight_status: DataFrame, **by: Column
) -> DataFrame:
    """Compute CO2 per seat and punctuality for every route in either feed, null where a feed has no valid rows.

    `by` adds grouping columns. The feeds are unioned and aggregated once instead of joined, so this
    also works on streaming DataFrames.
    """
    estimates = emissions.withColumns(by).select(
        *ROUTE_KEYS, *by, co2_kg_per_seat().alias("co2")
    )
    arrivals = flight_status.withColumnsRenamed(STATUS_ROUTE_RENAMES).withColumns(by)
    return (
        estimates.unionByName(
            arrivals.select(*ROUTE_KEYS, *by, is_punctual().alias("punctual")),
            allowMissingColumns=True,
        )
        .where(all_not_null(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS, *by)
        .agg(
            avg("co2").alias(CO2_COLUMN),
            percent_true(col("punctual")).alias("punctual_pct"),
        )
    )


def filter_complete_routes(route_metrics: DataFrame) -> DataFrame:
    """Keep the `route_figures` rows where both metrics are non-null."""
    return route_metrics.where(all_not_null(*ROUTE_MEASURES))


def build_daily_route_snapshots(
    emissions: DataFrame, flight_status: DataFrame, airport_lookup: DataFrame
) -> DataFrame:
    """Return routes with complete metrics per departure date (`snapshot_date`), using only that day's flights."""
    daily_metrics = route_figures(
        emissions, flight_status, snapshot_date=col("scheduled_departure").cast("date")
    )
    complete_routes = filter_complete_routes(daily_metrics).where(
        all_not_null("snapshot_date")
    )
    routes_with_city = look_up(
        complete_routes, upper("arrival_airport"), airport_lookup, "arrival_city"
    )
    return routes_with_city.select(
        *ROUTE_KEYS, "arrival_city", *ROUTE_MEASURES, "snapshot_date"
    )


def destination_cities(
    city_weather: DataFrame, attraction_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most populous city with both weather data and attractions for each `city` name and `by` group."""
    candidates = city_weather.join(attraction_counts, "geo_id")
    return first_per_key(
        candidates, ["geo_name", *by], largest_city_first()
    ).withColumnRenamed("geo_name", "city")


def airport_destinations(airport_lookup: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per airport whose city name is in `destination_cities`."""
    return airport_lookup.join(cities, "city")


def origin_spots(
    routes: DataFrame, destinations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join routes from all origins to `airport_destinations` on arrival airport and `by`, one row per matched route."""
    routes_with_iata = routes.withColumn("iata", upper("arrival_airport"))
    return routes_with_iata.join(destinations, ["iata", *by]).select(
        *by,
        "departure_airport",
        col("arrival_airport").alias("airport"),
        "city",
        "geo_id",
        *ROUTE_MEASURES,
        *WEATHER_MEASURES,
        *ATTRACTION_CATEGORIES,
    )
