"""Silver layer: harmonize the raw tables into route-level and city-level metrics.

Strings are matched exactly and duplicate rows are counted. Facts are pre-aggregated to counts or means
before joining, so duplicates are weighted correctly without causing join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from sunward.functions.logic import all_not_null
from sunward.functions.measures import (
    co2_kg_per_seat,
    is_punctual,
    percent_true,
    weighted_mean,
)
from sunward.operators.joins import repeat_rows, skew_join
from sunward.vocabulary import (
    ATTRACTION_CATEGORIES,
    CITY_LEVEL,
    CO2_COLUMN,
    MAJOR_CITY_POPULATION,
    POPULATION_SINCE,
    POPULATION_VARIABLE,
    ROUTE_KEYS,
    STATUS_ROUTE_RENAMES,
    US_FORECAST_COUNTRY,
    US_GEO_ID,
    WEATHER_MEASURES,
    ZIP_LEVEL,
)


def flight_emissions(emissions: DataFrame) -> DataFrame:
    """Compute mean CO2 per seat for each directed route, as a mean of per-estimate ratios, not a ratio of sums."""
    valid_estimates = emissions.where(
        (col("seats") != 0) & col("estimated_co2_total_tonnes").isNotNull()
    )
    return valid_estimates.groupBy(*ROUTE_KEYS).agg(
        avg(co2_kg_per_seat()).alias(CO2_COLUMN)
    )


def flight_punctuality(flight_status: DataFrame) -> DataFrame:
    """Compute the percentage of early or on-time arrivals per directed route, ignoring rows with null timeliness."""
    known_arrivals = flight_status.where(
        all_not_null("arrival_actual_ingate_timeliness")
    )
    return known_arrivals.groupBy(*STATUS_ROUTE_RENAMES).agg(
        percent_true(is_punctual()).alias("punctual_pct")
    )


def routes(route_emissions: DataFrame, route_punctuality: DataFrame) -> DataFrame:
    """Return the routes that have both emissions and punctuality metrics."""
    return route_emissions.join(
        route_punctuality.withColumnsRenamed(STATUS_ROUTE_RENAMES), list(ROUTE_KEYS)
    )


def filter_routes_from_home(all_routes: DataFrame, home: DataFrame) -> DataFrame:
    """Return the routes departing from the airport in `home`, a single-column DataFrame with at most one row.

    The scalar subquery is evaluated at run time, and Spark pushes the filter down to the scans of both feeds.
    """
    return all_routes.where(col("departure_airport") == home.scalar())


def weather_forecast(
    forecast_day: DataFrame, country: str = US_FORECAST_COUNTRY
) -> DataFrame:
    """Average each forecast measure per postal code across all dates and issue times."""
    mean_exprs = [
        avg(measure).alias(name) for name, measure in WEATHER_MEASURES.items()
    ]
    return (
        forecast_day.where(col("country") == country)
        .groupBy("postal_code")
        .agg(*mean_exprs)
    )


def get_population_observations(
    geo_timeseries: DataFrame,
    variable: str = POPULATION_VARIABLE,
    start_date: str = POPULATION_SINCE,
) -> DataFrame:
    """Return non-null population observations on or after `start_date` as (geo_id, date, value)."""
    is_recent = col("date") >= lit(start_date).cast("date")
    return geo_timeseries.where(
        (col("variable_name") == variable) & is_recent & col("value").isNotNull()
    ).select("geo_id", "date", "value")


def major_cities(
    populations: DataFrame,
    geo_index: DataFrame,
    geo_relationships: DataFrame,
    country: str = US_GEO_ID,
    population_threshold: float = MAJOR_CITY_POPULATION,
) -> DataFrame:
    """Return a country's cities with their peak population, where that peak exceeds the threshold.

    Cities whose population has since dropped below the threshold are still included.
    """
    above_threshold = populations.where(col("value") > population_threshold)
    peak_populations = above_threshold.groupBy("geo_id").agg(
        F.max("value").alias("total_population")
    )
    cities = (
        geo_index.where(col("level") == CITY_LEVEL)
        .select("geo_id", "geo_name")
        .distinct()
    )
    domestic_peaks = peak_populations.join(
        _get_child_places(geo_relationships, country), "geo_id", "left_semi"
    )
    return cities.join(domestic_peaks, "geo_id")


def _get_child_places(geo_relationships: DataFrame, parent_geo_id: str) -> DataFrame:
    """Return the direct children of `parent_geo_id`, with the number of edges to each as `n_paths`."""
    edges = geo_relationships.where(col("geo_id") == parent_geo_id)
    return edges.groupBy(col("related_geo_id").alias("geo_id")).agg(
        count("*").alias("n_paths")
    )


def city_zips(geo_relationships: DataFrame, country: str = US_GEO_ID) -> DataFrame:
    """Return a country's city-to-ZIP edges, with the number of country-to-city edges as `n_paths`."""
    city_zip_edges = geo_relationships.where(
        (col("level") == CITY_LEVEL) & (col("related_level") == ZIP_LEVEL)
    )
    return skew_join(
        city_zip_edges, _get_child_places(geo_relationships, country), "geo_id"
    ).select(
        col("geo_id").alias("city_geo_id"),
        col("geo_name").alias("city_geo_name"),
        col("related_geo_id").alias("zip_geo_id"),
        col("related_geo_name").alias("zip_geo_name"),
        "n_paths",
    )


def zip_codes_in_city(city_zip_edges: DataFrame) -> DataFrame:
    """Return one row per country-city-ZIP path, sorted by city."""
    # Include the ZIP code in the sort key so that a city with many ZIP codes can be split across partitions.
    return repeat_rows(city_zip_edges, "n_paths").orderBy("city_geo_id", "zip_geo_id")


def city_postal_codes(city_zip_edges: DataFrame) -> DataFrame:
    """Aggregate `city_zips` to one row per (geo_id, postal_code), with the path count as `weight`."""
    group_keys = col("city_geo_id").alias("geo_id"), col("zip_geo_name").alias(
        "postal_code"
    )
    return city_zip_edges.groupBy(*group_keys).agg(F.sum("n_paths").alias("weight"))


def city_weather(
    cities: DataFrame,
    postal_codes: DataFrame,
    postal_weather: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each city's weighted mean of its ZIP-level forecast means, dropping cities with no forecast.

    A ZIP code's weight does not depend on its number of forecast days. `by` lists additional
    `postal_weather` columns to group by.
    """
    mean_exprs = [
        weighted_mean(col(name), col("weight")).alias(name) for name in WEATHER_MEASURES
    ]
    weather = (
        skew_join(postal_codes, postal_weather, "postal_code")
        .groupBy("geo_id", *by)
        .agg(*mean_exprs)
    )
    return cities.join(weather, "geo_id")


def attraction_counts(
    poi: DataFrame,
    poi_addresses: DataFrame,
    addresses: DataFrame,
    categories: Mapping[str, str] = ATTRACTION_CATEGORIES,
    country: str = US_GEO_ID,
) -> DataFrame:
    """Count (POI, bridge row, address) combinations by category for each `geo_id` that has at least one."""
    counts_by_poi = (
        poi.where(col("category_main").isin(*categories.values()))
        .groupBy("poi_id")
        .agg(
            *[
                count_if(col("category_main") == label).alias(name)
                for name, label in categories.items()
            ]
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in categories]
    counts_by_address = (
        skew_join(poi_addresses, counts_by_poi, "poi_id")
        .groupBy("address_id")
        .agg(*sum_exprs)
    )
    domestic_addresses = addresses.where(col("id_country") == country)
    return (
        skew_join(domestic_addresses, counts_by_address, "address_id")
        .groupBy(col("id_city").alias("geo_id"))
        .agg(*sum_exprs)
    )


def attractions(cities: DataFrame, counts: DataFrame) -> DataFrame:
    """Join cities to their attraction counts, dropping cities with no attractions."""
    return cities.select("geo_id", "geo_name").join(counts, "geo_id")
