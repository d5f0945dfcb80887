"""Shared datasets and their dependencies on the raw tables and on each other."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from sunward import vocabulary
from sunward.operators.joins import look_up
from sunward.plans import destinations, silver
from sunward.sources import documents
from sunward.sources.raw import Sources
from sunward.sources.scratch import materialize


@dataclass(frozen=True)
class CityScope:
    """Criteria for selecting cities: a country, a population threshold and a start date for population data."""

    country_geo_id: str = vocabulary.US_GEO_ID
    forecast_country: str = vocabulary.US_FORECAST_COUNTRY
    population_variable: str = vocabulary.POPULATION_VARIABLE
    population_since: str = vocabulary.POPULATION_SINCE
    population_above: float = vocabulary.MAJOR_CITY_POPULATION


MAJOR_US_CITIES = CityScope()


class Datasets:
    """Datasets derived from one set of sources and one branch's configuration files.

    Each is a lazy DataFrame whose plan is built on first access. Only `split_at` materializes any of them.
    """

    def __init__(
        self, sources: Sources, branch: str = "main", scope: CityScope = MAJOR_US_CITIES
    ):
        self.sources = sources
        self.branch = branch
        self.scope = scope

    @staticmethod
    def open(spark: SparkSession, data_dir: str, branch: str = "main") -> Datasets:
        return Datasets(Sources(spark, data_dir), branch)

    def split_at(self, cutoff: datetime) -> tuple[Datasets, Datasets]:
        """Split into datasets for feed records delivered before `cutoff` and those delivered at or after it.

        Cities and postal codes do not depend on the feeds, so they are materialized once and shared.
        """
        cities = materialize(self.major_cities)
        postal_codes = materialize(self.city_postal_codes)
        before, after = (
            Datasets(sources, self.branch, self.scope)
            for sources in self.sources.split_at(cutoff)
        )
        for datasets in (before, after):
            datasets.major_cities, datasets.city_postal_codes = cities, postal_codes
        return before, after

    @cached_property
    def home(self) -> DataFrame:
        return documents.home_airport(
            self.sources.config_file(f"{self.branch}/{documents.HOME_FILE}")
        )

    @cached_property
    def airports(self) -> DataFrame:
        return documents.parse_airport_list(
            self.sources.config_file(f"{self.branch}/{documents.AIRPORT_LIST_FILE}")
        )

    @cached_property
    def airport_lookup(self) -> DataFrame:
        return self.airports.select("iata", "city")

    def with_arrival_city(self, routes: DataFrame) -> DataFrame:
        return look_up(
            routes, upper("arrival_airport"), self.airport_lookup, "arrival_city"
        )

    @cached_property
    def flight_emissions(self) -> DataFrame:
        return silver.flight_emissions(self.sources["emissions"])

    @cached_property
    def flight_punctuality(self) -> DataFrame:
        return silver.flight_punctuality(self.sources["flight_status"])

    @cached_property
    def routes(self) -> DataFrame:
        return silver.routes(self.flight_emissions, self.flight_punctuality)

    @cached_property
    def flights_from_home(self) -> DataFrame:
        routes = silver.filter_routes_from_home(self.routes, self.home)
        return self.with_arrival_city(routes).select(
            *vocabulary.ROUTE_KEYS, "arrival_city", *vocabulary.ROUTE_MEASURES
        )

    @cached_property
    def weather_forecast(self) -> DataFrame:
        return silver.weather_forecast(
            self.sources["forecast_day"], self.scope.forecast_country
        )

    @cached_property
    def populations(self) -> DataFrame:
        timeseries = self.sources["geo_timeseries"]
        return silver.get_population_observations(
            timeseries, self.scope.population_variable, self.scope.population_since
        )

    @cached_property
    def major_cities(self) -> DataFrame:
        geo_tables = self.sources["geo_index"], self.sources["geo_relationships"]
        return silver.major_cities(
            self.populations,
            *geo_tables,
            self.scope.country_geo_id,
            self.scope.population_above,
        )

    @cached_property
    def major_us_cities(self) -> DataFrame:
        return self.major_cities.orderBy(*destinations.largest_city_first())

    @cached_property
    def city_zips(self) -> DataFrame:
        return silver.city_zips(
            self.sources["geo_relationships"], self.scope.country_geo_id
        )

    @cached_property
    def zip_codes_in_city(self) -> DataFrame:
        return silver.zip_codes_in_city(self.city_zips)

    @cached_property
    def city_postal_codes(self) -> DataFrame:
        return silver.city_postal_codes(self.city_zips)

    @cached_property
    def weather_joined_with_major_cities(self) -> DataFrame:
        return silver.city_weather(
            self.major_us_cities, self.city_postal_codes, self.weather_forecast
        )

    @cached_property
    def poi_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self.sources["poi"],
            self.sources["poi_addresses"],
            self.sources["addresses"],
        )

    @cached_property
    def attraction_counts(self) -> DataFrame:
        return silver.attraction_counts(
            *self.poi_tables, country=self.scope.country_geo_id
        )

    @cached_property
    def attractions(self) -> DataFrame:
        return silver.attractions(self.major_us_cities, self.attraction_counts)

    @cached_property
    def harmonized_spots(self) -> DataFrame:
        return destinations.harmonized_spots(
            self.flights_from_home, self.weather_joined_with_major_cities
        )

    @cached_property
    def harmonized_spots_with_attractions(self) -> DataFrame:
        return destinations.with_attractions(self.harmonized_spots, self.attractions)

    @cached_property
    def route_figures(self) -> DataFrame:
        return destinations.route_figures(
            self.sources["emissions"], self.sources["flight_status"]
        )

    @cached_property
    def destination_cities(self) -> DataFrame:
        return destinations.destination_cities(
            self.weather_joined_with_major_cities, self.attraction_counts
        )

    @cached_property
    def airport_destinations(self) -> DataFrame:
        return destinations.airport_destinations(
            self.airport_lookup, self.destination_cities
        )

    @cached_property
    def origin_spots(self) -> DataFrame:
        return destinations.origin_spots(self.routes, self.airport_destinations)
