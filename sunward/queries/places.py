"""Queries on cities, airports and points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunward.plans import airports, places
from sunward.plans.datasets import Datasets
from sunward.sources.raw import Sources


def city_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each major city's population trend since 2020 and whether it would still qualify as major."""
    datasets = Datasets.open(spark, data_dir)
    return places.compute_population_trends(
        datasets.populations, datasets.major_us_cities
    )


def geo_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestor-descendant pairs in the geographic hierarchy, at any depth."""
    return places.find_descendants(Sources(spark, data_dir)["geo_relationships"])


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group US cities connected by shared ZIP codes into metro areas."""
    return places.find_metro_areas(Datasets.open(spark, data_dir).city_zips)


def city_attraction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank major cities by POIs per capita within each category."""
    datasets = Datasets.open(spark, data_dir)
    return places.compute_attraction_density(
        *datasets.poi_tables, datasets.major_us_cities
    )


def duplicate_attraction_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate POI listings at the same address, which inflate attraction counts."""
    sources = Sources(spark, data_dir)
    return places.find_duplicate_listings(sources["poi"], sources["poi_addresses"])


def ambiguous_airport_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports that the join on city name may match to the wrong city, with their traffic volume."""
    datasets = Datasets.open(spark, data_dir)
    matches_df = airports.match_cities_by_name(
        datasets.airports, datasets.major_us_cities
    )
    return airports.find_ambiguous_matches(
        matches_df, datasets.sources["flight_status"]
    )


def airport_city_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each airport whose city name matches no known city."""
    datasets = Datasets.open(spark, data_dir)
    return airports.suggest_city_name_corrections(
        datasets.airport_lookup, datasets.sources["geo_index"]
    )


def airport_city_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each airport's city from the nearest address within 25 km, avoiding city name ambiguity."""
    datasets = Datasets.open(spark, data_dir)
    return airports.find_nearest_addresses(
        datasets.airports, datasets.sources["addresses"]
    )


def attractions_near_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aquariums, zoos and Korean restaurants within 40 km of each airport, regardless of city."""
    datasets = Datasets.open(spark, data_dir)
    return airports.count_nearby_attractions(datasets.airports, *datasets.poi_tables)
