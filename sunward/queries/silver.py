"""Harmonized silver views and the vacation spots derived from them for the home airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunward.plans.datasets import Datasets
from sunward.sources.raw import Sources


def flight_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kilograms of CO2 per seat for each route."""
    return Datasets.open(spark, data_dir).flight_emissions


def flight_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of on-time arrivals for each route."""
    return Datasets.open(spark, data_dir).flight_punctuality


def flights_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes from the airport in the home file, with CO2 and punctuality metrics."""
    return Datasets(Sources(spark, data_dir).staged()).flights_from_home


def weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the averages of the four forecast metrics for each US postal code."""
    return Datasets.open(spark, data_dir).weather_forecast


def major_us_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US cities whose population has exceeded 100,000 since 2020, largest first."""
    return Datasets.open(spark, data_dir).major_us_cities


def zip_codes_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every US city paired with each of its ZIP codes, ordered by city."""
    return Datasets.open(spark, data_dir).zip_codes_in_city


def weather_joined_with_major_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average forecast for each major city, weighting all ZIP codes equally."""
    return Datasets.open(spark, data_dir).weather_joined_with_major_cities


def attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aquariums, zoos and Korean restaurants in each major city."""
    return Datasets.open(spark, data_dir).attractions


def harmonized_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table's merge source: routes from the home airport joined with destination weather."""
    return Datasets.open(spark, data_dir).harmonized_spots


def harmonized_spots_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the harmonized spots that have attractions, with their attraction counts."""
    return Datasets.open(spark, data_dir).harmonized_spots_with_attractions
